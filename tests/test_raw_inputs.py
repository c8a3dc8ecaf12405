"""Jobs run on raw text and JSON lines as they do on tables."""

from __future__ import annotations

import json

import pytest
from pyspark.errors import AnalysisException

from visitlens.plans import clicks, ratings
from visitlens.sources import read_table

# Made-up clicks: a short line, an empty one, a bad id and a quote that means nothing.
CLICKS = "1\t10.5\thttp%3A%2F%2Fwww.a.example%2F\n2\t11\n\nx\t12\thttp://b.example/\n2\t13\thttp://b.example/\"q\n1\t14\thttp://b.example/\textra\n"


def test_domain_report_from_ragged_text_and_a_json_cohort(spark, tmp_path):
    (tmp_path / "click_log.tsv").write_text(CLICKS)
    (tmp_path / "autousers.json").write_text(json.dumps({"autousers": ["1", "1", "n/a"]}))
    got = [tuple(r) for r in clicks.relevant_domains_report(spark, str(tmp_path)).collect()]
    assert got == [("a.example", 0.5), ("b.example", 0.25)]
    reasons = {r["reason"] for r in clicks.click_log_rejects(spark, str(tmp_path)).collect()}
    assert reasons == {"bad_uid", "no_url"}
    table = tmp_path / "table"
    for name in ("click_log", "autousers"):
        read_table(spark, str(tmp_path), name).write.parquet(f"{table}/{name}.parquet")
    assert got == [tuple(r) for r in clicks.relevant_domains_report(spark, str(table)).collect()]


def test_rating_report_from_text(spark, tmp_path):
    (tmp_path / "film_ratings.tsv").write_text("u1\t1\t5\t100\nu2\t1\t3\t101\nu2\t2\t3\t102\nu3\t2\n")
    assert tuple(ratings.rating_histogram_report(spark, str(tmp_path)).first()) == ([1, 1], [2, 1])


def test_an_input_without_any_file_fails(spark, tmp_path):
    with pytest.raises(AnalysisException):
        read_table(spark, str(tmp_path), "domain_cats")
