"""Shop messages, routing, sales windows and the user x item matrix."""

from __future__ import annotations

import json
import os

import pytest
from visitlens.operators import shop as ops
from visitlens.plans import shop as jobs
from visitlens.sources import from_position


def _messages(spark, values):
    rows = [(0, i, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, kafka_ts timestamp, value string")


def _event(event_type, price, uid, ts, item="item-1", category="Kitchen Tools"):
    return json.dumps(
        {"event_type": event_type, "category": category, "item_id": item, "item_price": price,
         "uid": uid, "timestamp": ts}
    )


def test_decoding_is_strict_per_field(spark):
    values = [
        _event("view", 100, "a", 1),
        '{"event_type":"buy","item_price":"1290","uid":7,"timestamp":5,"extra":1}',
        '{"event_type":"view","category":"x","item_id":"y","ite',
        "[1, 2]",
        '{"event_type":"BUY","item_price":12.5,"uid":null,"timestamp":9}',
    ]
    got = [tuple(r)[2:] for r in ops.decode_shop_messages(_messages(spark, values)).orderBy("kafka_offset").collect()]
    assert got[0] == ("view", "Kitchen Tools", "item-1", 100, "a", 1)
    assert got[1] == ("buy", None, None, None, None, 5)
    assert got[2] == (None,) * 6 and got[3] == (None,) * 6
    assert got[4] == ("BUY", None, None, None, None, 9)
    reasons = [r["reason"] for r in ops.message_rejects(_messages(spark, values)).orderBy("kafka_offset").collect()]
    assert reasons == ["missing_field", "bad_json", "bad_json", "missing_field"]


def _dates(folder):
    return sorted(d for d in os.listdir(folder) if d.startswith("date_rep="))


def test_routing_layout_and_dynamic_overwrite(spark, tmp_path):
    values = [
        _event("view", 1, "a", 1704153599999),
        _event("buy", 2, "b", 1704153600000),
        _event("click", 3, "c", 1704153600000),
        _event("view", 4, None, 1704153600001),
    ]
    prefix = str(tmp_path / "routes")
    ops.write_routes(ops.route_events(ops.decode_shop_messages(_messages(spark, values))), prefix)
    assert _dates(f"{prefix}/view") == ["date_rep=20240101", "date_rep=20240102"]
    assert _dates(f"{prefix}/buy") == ["date_rep=20240102"]
    back = ops.read_routes(spark, prefix).collect()
    assert sorted((r["event_type"], r["uid"] or "", r["date"]) for r in back) == sorted(
        [("view", "a", "20240101"), ("buy", "b", "20240102"), ("view", "", "20240102")]
    )
    later = [_event("view", 9, "z", 1704240000000)]
    ops.write_routes(
        ops.route_events(ops.decode_shop_messages(_messages(spark, later))), prefix, dynamic_overwrite=True
    )
    assert _dates(f"{prefix}/view") == ["date_rep=20240101", "date_rep=20240102", "date_rep=20240103"]


def test_start_position(spark):
    rows = [(p, o, None, "{}") for p in (0, 1) for o in range(4)]
    msgs = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, kafka_ts timestamp, value string")
    kept = sorted((r[0], r[1]) for r in from_position(msgs, {0: 2}).collect())
    assert kept == [(0, 2), (0, 3), (1, 0), (1, 1), (1, 2), (1, 3)]
    assert from_position(msgs, "earliest").count() == 8


def _events(spark, rows):
    return spark.createDataFrame(
        rows, "event_type string, category string, item_id string, item_price long, uid string, timestamp long"
    )


HOUR = 3_600_000


def test_hourly_and_sliding_windows(spark):
    ev = _events(spark, [
        ("buy", "c", "i", 100, "a", 10 * HOUR), ("view", "c", "i", 5, "a", 10 * HOUR + HOUR // 2),
        ("buy", "c", "i", 50, None, 11 * HOUR - 1), ("view", "c", "i", 5, "b", 11 * HOUR),
        ("BUY", "c", "i", 7, "b", None),
    ])
    got = {r["start_ts"]: tuple(r)[1:] for r in ops.hourly_sales(ev).collect()}
    assert got == {36000: (39600, 150, 2, 2, 75.0), 39600: (43200, None, 1, 0, None)}
    sliding = {r["start_ts"]: r["visitors"] for r in ops.sliding_sales(ev, 60, 30).collect()}
    assert sliding == {34200: 1, 36000: 2, 37800: 2, 39600: 1}


def test_late_events_are_behind_the_watermark(spark, sf001):
    late = jobs.late_shop_events(spark, sf001).collect()
    assert all(r["start_ts"] * 1000 + HOUR <= r["watermark_ms"] for r in late)


def test_top_items_ranks_whole_categories(spark):
    rows = [("buy", "Pets", f"item-{i}", 1, "u", 1) for i in range(40) for _ in range(i % 7)]
    ranked = ops.top_items_per_category(_events(spark, rows), 5).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == [1, 2, 3, 4, 5]
    assert [r["item_id"] for r in ranked] == ["item-13", "item-20", "item-27", "item-34", "item-6"]


DAY = 86_400_000


def test_late_events_small_case(spark):
    import datetime as dt

    def msg(offset, arrival_s, event_ms):
        arrival = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=arrival_s)
        return (0, offset, arrival, _event("view", 1, "u", event_ms))

    base = 1704067200000  # 2024-01-01 00:00 UTC
    rows = [
        msg(0, 0, base + 10 * HOUR),           # first trigger: no watermark yet
        msg(1, 10, base + 14 * HOUR),          # second trigger: watermark 09:00
        msg(2, 20, base + 10 * HOUR + 1),      # third trigger: watermark 13:00, window ended 11:00
        msg(3, 20, base + 12 * HOUR + 1),      # window ends 13:00, at the watermark: late
        msg(4, 20, base + 13 * HOUR + 1),      # window ends 14:00: kept
    ]
    messages = spark.createDataFrame(
        rows, "kafka_partition int, kafka_offset long, kafka_ts timestamp, value string"
    )
    from visitlens.sources import decode_messages, schemas

    decoded = decode_messages(messages, schemas.SHOP_EVENT, ("kafka_partition", "kafka_offset", "kafka_ts"))
    late = sorted(r["kafka_offset"] for r in ops.late_events(decoded).collect())
    assert late == [2, 3]
