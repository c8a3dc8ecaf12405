"""Client mart updates, erased users, abandoned carts and interest segments, on small rows made up for the tests."""

from __future__ import annotations

import datetime
import json
import random

import numpy as np

from visitlens.operators import segments
from visitlens.plans import privacy, streams
from visitlens.sources import schemas

HOUR = 3_600_000


def test_erased_users_leave_all_tables_and_nobody_else_does(spark, sf001, tmp_path):
    out = str(tmp_path / "new")
    report = privacy.erase_users(spark, sf001, output=out)
    removed = {(r["source"], r["uid"]): r["records"] for r in report.collect()}
    for name in privacy.PERSONAL_TABLES:
        old, new = spark.read.parquet(f"{sf001}/{name}.parquet"), spark.read.parquet(f"{out}/{name}.parquet")
        assert new.schema == old.schema and new.exceptAll(old).isEmpty()
        assert old.count() - new.count() == sum(n for (source, _), n in removed.items() if source == name)
    assert privacy.erase_users(spark, out, report.select("uid")).isEmpty()


def _messages(spark, folder: str, events: list[tuple[int, int, dict]]) -> None:
    """Made-up messages ``(offset, minute of arrival, event)``, appended to the topic's table."""
    start = datetime.datetime(1970, 1, 1)
    rows = [(0, n, start + datetime.timedelta(minutes=m), json.dumps(event)) for n, m, event in events]
    spark.createDataFrame(rows, schemas.MESSAGE).coalesce(1).write.mode("append").parquet(f"{folder}/shop_messages.parquet")


def test_abandoned_carts_over_restarts(spark, tmp_path):
    rng = random.Random(5)
    events = []
    for minute in range(7, 6 * 24 * 60, 7):
        kind = rng.choice(["cart", "cart", "buy", "view"]) if minute % 3 else "cart"
        # Few users buy often, so many carts stay.
        uid = rng.choice(["a", "b", None]) if kind == "buy" and minute % 11 else rng.choice("abcdefghij")
        event = {"event_type": kind, "item_id": rng.choice(["x", "y", None]), "uid": uid, "timestamp": minute * 60_000}
        events += [(minute, event)] * rng.choice([1, 1, 2])
    events = [(n, minute, event) for n, (minute, event) in enumerate(events)]
    newest = max(m for _, m, _ in events) * 60_000
    buys = [(e["uid"], e["timestamp"]) for _, _, e in events if e["event_type"] == "buy"]
    carts = {(e["uid"], e["item_id"], e["timestamp"]) for _, _, e in events if e["event_type"] == "cart" and e["item_id"]}
    left = {c for c in carts if not any(u == c[0] and c[2] <= t <= c[2] + 24 * HOUR for u, t in buys)}
    folder, out, checkpoint = (str(tmp_path / name) for name in ("topic", "out", "checkpoint"))
    third = len(events) // 3
    for part in (events[:third], events[third : 2 * third], events[2 * third - 5 :]):
        _messages(spark, folder, part)
        got = [tuple(r) for r in streams.abandoned_carts_stream(spark, folder, out, checkpoint).collect()]
    assert len(got) == len(set(got)) > 50
    assert {c for c in left if c[2] < newest - 26 * HOUR} <= set(got) <= {c for c in left if c[2] <= newest - 24 * HOUR}


def test_few_profiles_and_none(spark):
    visits = [(u, d) for u, times in {"a": 1, "b": 3}.items() for d in "xyy" * times] + [("c", "x"), ("d", "z"), ("e", "other")]
    frame = spark.createDataFrame(visits, "uid string, domain string")
    vocabulary = spark.createDataFrame([("x", 0), ("y", 1), ("z", 2)], "domain string, position int")
    for k, used in ((8, 3), (3, 3), (2, 2)):
        users = segments.profiles(frame, vocabulary)
        got = {r["uid"]: r["segment"] for r in segments.assign(users, segments.learn_segments(users, 3, k)).collect()}
        assert got["a"] == got["b"] and got["e"] is None and len({*got.values()} - {None}) == used
    nobody = segments.profiles(frame.where("uid = 'e'"), vocabulary)
    assert [r["segment"] for r in segments.assign(nobody, segments.learn_segments(nobody, 3)).collect()] == [None]
