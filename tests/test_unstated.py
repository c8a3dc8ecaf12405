"""Jobs whose results SQL cannot state exactly, checked against exact counts, round
trips and the laws their results must satisfy."""

from __future__ import annotations

import json
import math

from pyspark.sql import functions as F

from visitlens.operators import shop as shop_ops
from visitlens.plans import classifier, shop, weblogs


def test_approx_buyers_are_within_bounds(spark, sf001):
    approx = {r["start_ts"]: r["buyers"] for r in shop.approx_distinct_buyers_per_hour(spark, sf001).collect()}
    buys = shop.shop_events(spark, sf001).where(
        (F.col("event_type") == "buy") & F.col("uid").isNotNull() & F.col("timestamp").isNotNull()
    )
    exact = {
        r["start_ts"]: r["n"]
        for r in buys.groupBy((F.floor(F.col("timestamp") / 3_600_000) * 3600).alias("start_ts"))
        .agg(F.count_distinct("uid").alias("n"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    within_5 = sum(abs(approx[k] - n) <= 0.05 * n for k, n in exact.items())
    assert within_5 >= 0.95 * len(exact)
    assert all(abs(approx[k] - n) <= 0.15 * n for k, n in exact.items())


def test_price_quantiles_are_observed_prices_near_their_rank(spark, sf001):
    got = {r["shop_category"]: r for r in shop.approx_price_quantiles_by_category(spark, sf001).collect()}
    buys = shop_ops.with_shop_category(
        shop.shop_events(spark, sf001).where(
            (F.col("event_type") == "buy") & F.col("item_price").isNotNull() & F.col("category").isNotNull()
        )
    )
    prices = {}
    for r in buys.select("shop_category", "item_price").collect():
        prices.setdefault(r["shop_category"], []).append(r["item_price"])
    assert got.keys() == prices.keys()
    for category, values in prices.items():
        values.sort()
        n = len(values)
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = got[category][name]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (category, name, v)
            assert min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1), (category, name)


def test_sales_messages_parse_back_to_the_hourly_rows(spark, sf001):
    hourly = {r["start_ts"]: r.asDict() for r in shop.hourly_sales_metrics(spark, sf001).collect()}
    messages = [json.loads(r["value"]) for r in shop.sales_metric_messages(spark, sf001).collect()]
    assert len(messages) == len(hourly)
    for m in messages:
        row = hourly[m["start_ts"]]
        assert list(m) == [k for k in ["start_ts", "end_ts", "revenue", "visitors", "purchases", "aov"] if row[k] is not None]
        for key, value in row.items():
            if value is None:
                assert key not in m
            elif isinstance(value, float):
                assert math.isclose(m[key], value, rel_tol=1e-12)
            else:
                assert m[key] == value


def test_dashboard_counts_cover_each_days_users(spark, sf001):
    counts = classifier.dashboard_label_daily_counts(spark, sf001).collect()
    per_day = {}
    for r in counts:
        per_day[r["date"]] = per_day.get(r["date"], 0) + r["users"]
    bags = weblogs.dated_domain_bags(spark, sf001)
    expected = {r["date"]: r["n"] for r in bags.groupBy("date").agg(F.count_distinct("uid").alias("n")).collect()}
    assert per_day == expected


def test_staged_model_predicts_like_the_plain_classifier(spark, sf001):
    plain = {(r["uid"], r["gender_age"]): r["prediction"] for r in classifier.train_gender_age_classifier(spark, sf001).collect()}
    staged = {
        (r["uid"], r["gender_age"]): r["prediction"]
        for r in classifier.train_custom_stage_classifier(spark, sf001).collect()
        if r["gender_age"] is not None
    }
    assert staged == plain
