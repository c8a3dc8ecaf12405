"""Session helpers and which stored snapshots count as complete."""

from __future__ import annotations
from visitlens.session import fresh_path, shared_dir


def test_job_folders_live_under_the_shared_folder(spark):
    root = shared_dir(spark)
    a, b = fresh_path(spark, "job"), fresh_path(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
