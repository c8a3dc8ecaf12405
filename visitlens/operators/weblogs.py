"""Nested web logs: flattening, rejects, domain bags and traffic summaries.

A web log row holds a user id and an array of visits ``(url, timestamp)``. A valid
visit has a user id, a timestamp and a clean domain (see
:func:`visitlens.functions.web_domain`). Repeated rows and repeated visits count
every time they occur.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.functions import day_key, hour_of_day, iso_weekday, web_domain
from visitlens.operators.common import broadcast_if_small

REJECT_REASONS = ["no_visits", "no_uid", "no_timestamp", "bad_url"]


def explode_visits(logs: DataFrame, keys: Sequence[str] = ("uid",)) -> DataFrame:
    """One row per visit element: the keys, ``url``, ``timestamp`` and ``domain``.

    Rows with a null or empty visit array give nothing.
    """
    exploded = logs.select(*keys, F.explode("visits").alias("_v"))
    return exploded.select(
        *keys,
        F.col("_v.url").alias("url"),
        F.col("_v.timestamp").alias("timestamp"),
        web_domain(F.col("_v.url")).alias("domain"),
    )


def flatten_visits(logs: DataFrame, keys: Sequence[str] = ("uid",)) -> DataFrame:
    """Valid visits: keys, ``timestamp`` and ``domain``, all non-null."""
    visits = explode_visits(logs, keys)
    cond = F.col("timestamp").isNotNull() & F.col("domain").isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return visits.where(cond).select(*keys, "timestamp", "domain")


def weblog_rejects(logs: DataFrame) -> DataFrame:
    """Rows without visits and visits that cannot become valid visits, with a reason.

    One pass: ``explode_outer`` keeps rows whose array is null or empty as a single
    row with no visit, which gets the reason ``no_visits``.
    """
    exploded = logs.select(
        "uid",
        F.coalesce(F.size("visits"), F.lit(0)).alias("_n"),
        F.explode_outer("visits").alias("_v"),
    )
    url = F.col("_v.url")
    ts = F.col("_v.timestamp")
    no_visits = F.col("_n") <= 0
    reason = (
        F.when(no_visits, F.lit(REJECT_REASONS[0]))
        .when(F.col("uid").isNull(), F.lit(REJECT_REASONS[1]))
        .when(ts.isNull(), F.lit(REJECT_REASONS[2]))
        .when(web_domain(url).isNull(), F.lit(REJECT_REASONS[3]))
    )
    return exploded.select(
        "uid",
        F.when(~no_visits, url).alias("url"),
        F.when(~no_visits, ts).alias("timestamp"),
        reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


def domain_bags(logs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group of ``keys``: all non-null domains of its visits, repeats kept, sorted.

    Visits are first counted per (group, domain), so the shuffle carries one row per
    distinct domain of a group rather than one per visit, and a very active user's
    bag is expanded from its counts only at the end. On a stream, which allows one
    aggregation, domains are collected directly into a running bag.
    """
    visits = explode_visits(logs, keys).where(F.col("domain").isNotNull())
    if logs.isStreaming:
        # A stream keeps one aggregation state per group; bags grow as visits arrive.
        return visits.groupBy(*keys).agg(F.array_sort(F.collect_list("domain")).alias("domains"))
    counted = visits.groupBy(*keys, "domain").agg(F.count("*").alias("_n"))
    grouped = counted.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("domain", "_n"))).alias("_counts")
    )
    bag = F.flatten(F.transform("_counts", lambda x: F.array_repeat(x["domain"], x["_n"].cast("int"))))
    return grouped.select(*keys, bag.alias("domains"))


def user_daily_activity(visits: DataFrame) -> DataFrame:
    """Per user and UTC day: visits and distinct domains."""
    return (
        visits.withColumn("day", day_key("timestamp"))
        .groupBy("uid", "day")
        .agg(F.count("*").alias("visits"), F.count_distinct("domain").alias("domains"))
    )


def weekday_hour_visits(visits: DataFrame) -> DataFrame:
    """Traffic by ISO weekday and UTC hour: visits and distinct users."""
    return (
        visits.select("uid", iso_weekday("timestamp").alias("weekday"), hour_of_day("timestamp").alias("hour"))
        .groupBy("weekday", "hour")
        .agg(F.count("*").alias("visits"), F.count_distinct("uid").alias("users"))
    )


def _categorised(visits: DataFrame, categories: DataFrame, how: str) -> DataFrame:
    cats = broadcast_if_small(categories.select("domain", "category"))
    return visits.join(cats, "domain", how)


def uncategorised_domains(visits: DataFrame, categories: DataFrame) -> DataFrame:
    """Visited domains without a category, with visits and distinct users."""
    cats = broadcast_if_small(categories.select("domain"))
    missing = visits.join(cats, "domain", "left_anti")
    return missing.groupBy("domain").agg(
        F.count("*").alias("visits"), F.count_distinct("uid").alias("users")
    )


def category_traffic_daily(visits: DataFrame, categories: DataFrame) -> DataFrame:
    """Per UTC day and category (null for uncategorised): visits and distinct users."""
    joined = _categorised(visits, categories, "left")
    return (
        joined.withColumn("day", day_key("timestamp"))
        .groupBy("day", "category")
        .agg(F.count("*").alias("visits"), F.count_distinct("uid").alias("users"))
    )


def web_category_counts(logs: DataFrame, categories: DataFrame) -> DataFrame:
    """Per user and ``web_<category>``: visits to domains of that category.

    Timestamps are not needed; the category name is used as stored.
    """
    visits = explode_visits(logs).where(F.col("uid").isNotNull() & F.col("domain").isNotNull())
    joined = _categorised(visits.select("uid", "domain"), categories, "inner")
    return joined.groupBy(
        "uid", F.concat(F.lit("web_"), F.col("category")).alias("web_category")
    ).agg(F.count("*").alias("n"))


def label_domain_relevance(labelled_logs: DataFrame, k: int = 50) -> DataFrame:
    """Per gender-age label, its ``k`` most characteristic domains, ranked 1..k.

    For label L and domain d: ``a`` visits to d in rows labelled L, ``n`` all visits
    to d and ``A`` all visits in rows labelled L; relevance is ``a * a / (n * A)``.
    Counts are aggregated to one row per (label, domain) before any join; the
    per-label totals have one row per label and are broadcast once their size is
    checked; the ranking spreads each label over sub-groups (see ``top_k_per_group``).
    """
    from visitlens.operators.common import relevance, top_k_per_group

    visits = explode_visits(labelled_logs, ["gender_age"]).where(
        F.col("gender_age").isNotNull() & F.col("domain").isNotNull()
    )
    counts = visits.groupBy("gender_age", "domain").agg(F.count("*").alias("_label_visits"))
    per_domain = counts.groupBy("domain").agg(F.sum("_label_visits").alias("_domain_visits"))
    per_label = broadcast_if_small(
        counts.groupBy("gender_age").agg(F.sum("_label_visits").alias("_label_total"))
    )
    scored = counts.join(per_domain, "domain").join(per_label, "gender_age").select(
        "gender_age",
        "domain",
        relevance(F.col("_label_visits"), F.col("_domain_visits"), F.col("_label_total")).alias("relevance"),
    )
    ranked = top_k_per_group(
        scored,
        ["gender_age"],
        [F.col("relevance").desc(), F.col("domain").asc()],
        k,
        spread_cols=["domain"],
    )
    return ranked.select("gender_age", F.col("rank").cast("int").alias("rank"), "domain", "relevance")


def approx_distinct_visitors(visits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per domain (HyperLogLog++, relative error ``rsd``)."""
    return visits.groupBy("domain").agg(F.approx_count_distinct("uid", rsd).alias("users"))


def most_visited_domains(visits: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most visited domains with their visit counts, ties by domain.

    One pass: visits are counted per domain with map-side partial aggregation and the
    top ``k`` are taken per partition before a final merge of at most ``k`` rows each.
    The counts are exact, which is within any error bound asked of an estimate.
    """
    counts = visits.groupBy("domain").agg(F.count("*").alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("domain").asc()).limit(k)
