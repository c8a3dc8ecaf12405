"""Randomised checks against brute-force Python versions of the same computations."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from visitlens.operators import clicks as click_ops
from visitlens.operators import shop as shop_ops
from visitlens.operators.common import top_k_per_group
from visitlens.sources import decode_messages, schemas

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(
    rows=st.lists(
        st.tuples(st.sampled_from(["g1", "g2", "g3"]), st.integers(0, 40), st.integers(0, 5)),
        min_size=1,
        max_size=120,
        unique_by=lambda r: (r[0], r[1]),
    ),
    k=st.integers(1, 6),
)
def test_two_stage_top_k_is_exact(spark, rows, k):
    df = spark.createDataFrame([(g, f"item-{i:02d}", n) for g, i, n in rows], "g string, item string, n long")
    got = {
        (r["g"], r["rank"]): r["item"]
        for r in top_k_per_group(df, ["g"], [F.col("n").desc(), F.col("item").asc()], k, spread=4,
                                 spread_cols=["item"]).collect()
    }
    expected = {}
    for g in {r[0] for r in rows}:
        ranked = sorted(((-n, f"item-{i:02d}") for gg, i, n in rows if gg == g))[:k]
        for rank, (_, item) in enumerate(ranked, start=1):
            expected[(g, rank)] = item
    assert got == expected


@SETTINGS
@given(
    clicks=st.lists(st.tuples(st.integers(1, 8), st.sampled_from(["a", "b", "c", "d"])), min_size=1, max_size=60),
    cohort=st.lists(st.integers(1, 8), min_size=1, max_size=5),
    partitions=st.integers(1, 5),
)
def test_relevance_matches_brute_force_and_partitioning(spark, clicks, cohort, partitions):
    df = spark.createDataFrame(clicks, "uid bigint, domain string").repartition(partitions)
    members = spark.createDataFrame([(u,) for u in cohort], "uid bigint").distinct()
    got = {r["domain"]: r["relevance"] for r in click_ops.domain_relevance_scores(df, members).collect()}
    ids = set(cohort)
    a = {d: sum(1 for u, dd in clicks if dd == d and u in ids) for _, d in clicks}
    n = {d: sum(1 for _, dd in clicks if dd == d) for _, d in clicks}
    total = sum(a.values())
    expected = {d: a[d] * a[d] / (n[d] * total) for d in a if a[d] > 0}
    assert got.keys() == expected.keys()
    for d, v in expected.items():
        assert abs(got[d] - v) <= 1e-12 * max(1.0, v)


HOUR = 3_600_000
BASE = 1704067200000


@SETTINGS
@given(
    events=st.lists(
        st.tuples(
            st.one_of(st.integers(0, 40), st.integers(86_390, 86_410), st.integers(172_790, 172_810)),
            st.integers(0, 30 * HOUR),
        ),
        min_size=1,
        max_size=40,
    ),
)
def test_late_events_match_a_trigger_by_trigger_replay(spark, events):
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for offset, (arrival_s, event_ms) in enumerate(events):
        value = json.dumps({"event_type": "view", "category": "c", "item_id": "i", "item_price": 1,
                            "uid": "u", "timestamp": BASE + event_ms})
        rows.append((0, offset, start + dt.timedelta(seconds=arrival_s), value))
    messages = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, kafka_ts timestamp, value string")
    decoded = decode_messages(messages, schemas.SHOP_EVENT, ("kafka_partition", "kafka_offset", "kafka_ts"))
    got = sorted(r["kafka_offset"] for r in shop_ops.late_events(decoded).collect())

    # Replay: five-second triggers by arrival; the watermark of a trigger is the largest
    # event time of all earlier triggers minus one hour.
    triggers = sorted({arrival // 5 for arrival, _ in events})
    expected = []
    for t in triggers:
        earlier = [BASE + ms for arrival, ms in events if arrival // 5 < t]
        if not earlier:
            continue
        watermark = max(earlier) - HOUR
        for offset, (arrival, ms) in enumerate(events):
            ts = BASE + ms
            if arrival // 5 == t and (ts // HOUR + 1) * HOUR <= watermark:
                expected.append(offset)
    assert got == sorted(expected)
