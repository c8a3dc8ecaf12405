"""Events loaded once from a topic that repeats itself, compaction, and interrupted snapshots."""

from __future__ import annotations

import datetime
import json
import re

import pytest

from visitlens.operators import compaction
from visitlens.plans import streams
from visitlens.sources import schemas
from visitlens.streaming import shop as shop_stream
from visitlens.streaming.io import table_stream

DAY = 86_400_000


def _deliveries(spark, folder: str, rows: list[tuple[int, int, str]]) -> None:
    """Made-up deliveries ``(partition, minute of arrival, message)``, appended to the topic's table."""
    start = datetime.datetime(2026, 3, 2)
    numbered = [(p, 100 * m + i, start + datetime.timedelta(minutes=m), v) for i, (p, m, v) in enumerate(rows)]
    spark.createDataFrame(numbered, schemas.MESSAGE).coalesce(1).write.mode("append").parquet(f"{folder}/shop_messages.parquet")


def test_events_are_loaded_once_over_restarts_and_lagging_partitions(spark, tmp_path):
    event = {"event_type": "buy", "item_id": "i", "uid": "u", "timestamp": DAY}
    a, b, c, late = (json.dumps({**event, "category": x}) for x in ("a", "b", "c", "late"))
    folder, out, checkpoint = str(tmp_path), str(tmp_path / "out"), str(tmp_path / "checkpoint")
    _deliveries(spark, folder, [(0, 0, a), (0, 1, b), (0, 1, b), (0, 2, "{broken"), (0, 6000, c)])
    first = streams.unique_shop_events_stream(spark, folder, out, checkpoint)
    assert sorted(r["category"] for r in first.collect()) == ["a", "b", "c"]
    # Another partition is read four days behind; its messages count, and a repeated one doesn't.
    _deliveries(spark, folder, [(1, 3, late), (1, 6010, c)])
    second = streams.unique_shop_events_stream(spark, folder, out, checkpoint)
    rows = sorted((r["category"], r["date"]) for r in second.collect())
    assert rows == [("a", "19700102"), ("b", "19700102"), ("c", "19700102"), ("late", "19700102")]


def test_unique_events_start_where_asked(spark, tmp_path):
    _deliveries(spark, str(tmp_path), [(0, 0, '{"uid":"old"}'), (0, 5, '{"uid":"new"}'), (1, 0, '{"uid":"other"}')])
    got = streams.unique_shop_events_stream(spark, str(tmp_path), start_at={0: 400})
    assert {r["uid"] for r in got.collect()} == {"new", "other"}


def test_messages_and_users_share_a_bounded_number_of_states(spark, tmp_path):
    _deliveries(spark, str(tmp_path), [(0, 0, '{"uid":"a"}')])
    messages = table_stream(spark, str(tmp_path), "shop_messages", schemas.MESSAGE)
    for events in (shop_stream.unique_events(messages), shop_stream.abandoned_carts(messages)):
        plan = events._jdf.queryExecution().analyzed().toString()
        assert re.search(r"FlatMapGroupsInPandasWithState .*?, \[share#", plan)


def _route(spark, prefix: str, days: list[str | None]) -> None:
    rows = [("view", "c", f"i{n}", n, "u", None, day, day) for n, day in enumerate(days)]
    frame = spark.createDataFrame(rows, "event_type string, category string, item_id string, item_price long, uid string, timestamp long, date string, date_rep string")
    frame.repartition(3).write.mode("append").partitionBy("date_rep").json(f"{prefix}/view")


def test_compaction_keeps_every_record_and_survives_an_interruption(spark, tmp_path, monkeypatch):
    prefix = str(tmp_path / "my routes")
    _route(spark, prefix, ["20260302"] * 9 + ["20260303"] * 5 + ["20260304"] * 6 + [None] * 4)
    before = sorted(tuple(r) for r in compaction.read_events(spark, prefix).fillna("").collect())
    old = compaction.current_files(spark, prefix, "view")
    with monkeypatch.context() as broken:
        # The run stops after it has written new files and before it lists what they replace.
        broken.setattr(compaction, "REPLACED_SCHEMA", "no schema")
        with pytest.raises(Exception):
            compaction.compact(spark, prefix)
    assert compaction.current_files(spark, prefix, "view") == old
    for _ in range(2):
        got = {tuple(r) for r in compaction.compact(spark, prefix).collect()}
        assert got == {("view", "20260302", 9), ("view", "20260303", 5)}
        assert sorted(tuple(r) for r in compaction.read_events(spark, prefix).fillna("").collect()) == before
    new = compaction.current_files(spark, prefix, "view")
    for day, fewer in (("20260302", True), ("20260303", True), ("20260304", False), ("__HIVE", False)):
        count = [sum(f"date_rep={day}" in f for f in files) for files in (old, new)]
        assert count[1] == (1 if fewer else count[0])
    _route(spark, prefix, ["20260302"])  # a late event
    assert ("view", "20260302", 10) in {tuple(r) for r in compaction.compact(spark, prefix).collect()}
