"""Work around an audience cohort: users who resemble it, how its sites drift, and crawlers.

Builds on the click cleaning and the relevance measure of :mod:`visitlens.operators.clicks`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlens.functions.clock import MS_PER_DAY, MS_PER_HOUR
from visitlens.operators.clicks import COHORT_BROADCAST_ROWS, _checked, _cohort_counts, relevance_scores
from visitlens.operators.common import broadcast_if_small, relevance

MS_PER_MINUTE = 60_000
LAST_SECOND = 253_402_300_799  # of the year 9999


def lookalike_audience(clicks: DataFrame, cohort: DataFrame) -> DataFrame:
    """Every clicking user outside the cohort with the mean relevance of the domains clicked.

    A domain that no cohort member clicked has relevance 0. Clicks are counted per user and
    domain once; domains' relevance and users' scores both come from these counts, so neither
    a crawler nor a popular domain brings its single clicks into a join.
    """
    members = broadcast_if_small(cohort.select("uid").withColumn("_member", F.lit(True)), COHORT_BROADCAST_ROWS)
    counts = clicks.groupBy("uid", "domain").agg(F.count("*").alias("_n")).join(members, "uid", "left").checkpoint(eager=True)
    per_domain = counts.groupBy("domain").agg(
        F.sum(F.when(F.col("_member"), F.col("_n")).otherwise(0)).alias("cohort_visits"), F.sum("_n").alias("visits")
    )
    scores = relevance_scores(per_domain, "domain").select("domain", "relevance")
    others = counts.where(F.col("_member").isNull()).join(broadcast_if_small(scores), "domain", "left")
    weighed = F.sum(F.col("_n") * F.coalesce("relevance", F.lit(0.0)))
    return others.groupBy("uid").agg(F.sum("_n").alias("clicks"), weighed.alias("_sum")).select(
        "uid", "clicks", (F.col("_sum") / F.col("clicks")).alias("score")
    )


def timed_clicks(raw: DataFrame) -> DataFrame:
    """Clean clicks ``(uid, domain, ms)`` whose time can be read, in whole epoch milliseconds.

    The time is given as digits of seconds, optionally with a point and more digits. Clicks with
    any other time, or one after the year 9999, are left out.
    """
    seconds = F.regexp_extract("ts", r"^([0-9]+)(?:\.[0-9]+)?\z", 1).try_cast("bigint")
    part = F.rpad(F.substring(F.regexp_extract("ts", r"\.([0-9]+)\z", 1), 1, 3), 3, "0").cast("int")
    kept = _checked(raw).where(F.col("_reason").isNull()).withColumn("_s", seconds)
    return kept.where(F.col("_s") <= LAST_SECOND).select(
        F.col("_uid").alias("uid"), F.col("_domain").alias("domain"), (F.col("_s") * 1000 + part).alias("ms")
    )


def iso_week(ms: Column | str) -> Column:
    """ISO 8601 week of an epoch-ms instant in UTC, such as ``2026-W10``."""
    day = F.date_from_unix_date(F.floor((F.col(ms) if isinstance(ms, str) else ms) / MS_PER_DAY).cast("int"))
    year = F.lpad(F.date_part(F.lit("YEAROFWEEK"), day).cast("string"), 4, "0")
    return F.concat(year, F.lit("-W"), F.lpad(F.weekofyear(day).cast("string"), 2, "0"))


def relevance_by_week(clicks: DataFrame, cohort: DataFrame) -> DataFrame:
    """Relevance of every domain to the cohort within each ISO week of ``(uid, domain, ms)`` clicks."""
    keyed = clicks.select("uid", F.struct(iso_week("ms").alias("week"), "domain").alias("_key"))
    counts = _cohort_counts(keyed, cohort, "_key").where("cohort_visits > 0").select("_key.*", "cohort_visits", "visits").checkpoint(eager=True)
    totals = broadcast_if_small(counts.groupBy("week").agg(F.sum("cohort_visits").alias("_total")))
    score = relevance(F.col("cohort_visits"), F.col("visits"), F.col("_total"))
    return counts.join(totals, "week").select("week", "domain", "cohort_visits", "visits", score.alias("relevance"))


def click_rate_peaks(clicks: DataFrame, span_ms: int = MS_PER_MINUTE, block_ms: int = MS_PER_HOUR) -> DataFrame:
    """Per user of ``(uid, ms)`` clicks: all clicks, the most within ``span_ms``, and when these began.

    Clicks are counted per user and millisecond, then within blocks of time. Each block also
    gets the clicks of the ``span_ms`` after it, so no block has to see a whole user.
    """
    moments = clicks.groupBy("uid", "ms").agg(F.count("*").alias("_n"))
    own = F.floor(F.col("ms") / block_ms)
    before = F.floor((F.col("ms") - span_ms) / block_ms)
    dealt = moments.select("uid", "ms", "_n", own.alias("_own"), F.explode(F.array_distinct(F.array(own, before))).alias("_block"))
    ahead = Window.partitionBy("uid", "_block").orderBy("ms").rangeBetween(0, span_ms - 1)
    rates = dealt.withColumn("_rate", F.sum("_n").over(ahead)).where(F.col("_own") == F.col("_block"))
    best = F.max(F.struct("_rate", (-F.col("ms")).alias("_ms")))
    return rates.groupBy("uid").agg(F.sum("_n").alias("clicks"), best.alias("_best")).select(
        "uid", "clicks", F.col("_best._rate").alias("peak"), (-F.col("_best._ms")).alias("peak_ts")
    )
