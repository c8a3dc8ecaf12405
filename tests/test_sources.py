"""Connector options, schemas and live-job wiring that can be checked without services."""

from __future__ import annotations

import json

from visitlens.plans import live
from visitlens.sources import schemas
from visitlens.sources.messages import kafka_starting_offsets, kafka_writer_options
from visitlens.operators import shop as ops


def test_kafka_options():
    assert kafka_starting_offsets("shop", "earliest") == "earliest"
    assert json.loads(kafka_starting_offsets("shop", {0: 23, 2: 5})) == {"shop": {"0": 23, "2": 5}}
    assert json.loads(kafka_starting_offsets("shop", {1: 23}, partitions=3)) == {"shop": {"0": -2, "1": 23, "2": -2}}
    assert kafka_writer_options("h:9092", "out") == {"kafka.bootstrap.servers": "h:9092", "topic": "out"}


def test_weblog_messages_decode_with_the_declared_schema(spark):
    value = json.dumps({"uid": "u", "visits": [{"url": "http://a.example/", "timestamp": 5}]})
    df = spark.createDataFrame([(value,), ("{broken",)], "value string")
    rows = live.weblog_messages(df).collect()
    assert rows[0]["uid"] == "u" and rows[0]["visits"][0]["timestamp"] == 5
    assert rows[1]["uid"] is None
    assert live.weblog_messages(df).schema == schemas.WEBLOGS


def test_routing_day_in_another_zone(spark):
    events = spark.createDataFrame(
        [("view", "c", "i", 1, "u", 1704153599999)],
        "event_type string, category string, item_id string, item_price long, uid string, timestamp long",
    )
    assert ops.route_events(events).first()["date"] == "20240101"
    assert ops.route_events(events, tz="Europe/Moscow").first()["date"] == "20240102"


def test_command_line_runs_a_job(spark, sf001, tmp_path, capsys):
    from visitlens.__main__ import main

    out = str(tmp_path / "hourly")
    assert main(["shop.hourly_sales_metrics", sf001, f"save={out}"]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main([]) == 2
