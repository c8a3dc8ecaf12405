"""Click-log cleaning, the audience cohort and domain relevance.

A click is kept when its uid is a non-zero 64-bit integer and its URL form-decodes to
text starting with ``http`` that has a non-empty host. The domain is that host with
one leading ``www.`` removed, case kept. Relevance of a domain to a cohort is
``a * a / (n * A)``: ``a`` cohort clicks on the domain, ``n`` all clicks on it and
``A`` all cohort clicks, so it is high for domains the cohort visits much more often
than everybody else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.functions import click_host, form_decode, parse_int64, strip_www
from visitlens.operators.common import broadcast_if_small, relevance
from visitlens.sources.messages import parse_once

# Rejection reasons, in the order the checks run.
REJECT_REASONS = ["bad_uid", "no_url", "bad_escape", "not_http", "no_host"]

# Cohorts up to this many ids (8-byte keys) are broadcast to the click tasks.
COHORT_BROADCAST_ROWS = 2_000_000


def _checked(raw: DataFrame) -> DataFrame:
    """Raw clicks with the parsed uid, the domain and the first failing check.

    The uid and the URL are parsed once per line (see ``parse_once``); the checks
    and the domain read the parsed values.
    """
    parsed = parse_once(
        raw,
        ["uid", "ts", "url"],
        F.struct(parse_int64(F.col("uid")).alias("uid"), form_decode(F.col("url")).alias("decoded")),
        "_p",
    )
    return _with_reason(parsed)


def _with_reason(parsed: DataFrame) -> DataFrame:
    uid = F.col("_p.uid")
    decoded = F.col("_p.decoded")
    host = click_host(decoded)
    reason = (
        F.when(uid.isNull() | (uid == 0), F.lit(REJECT_REASONS[0]))
        .when(F.col("url").isNull(), F.lit(REJECT_REASONS[1]))
        .when(decoded.isNull(), F.lit(REJECT_REASONS[2]))
        .when(~decoded.startswith("http"), F.lit(REJECT_REASONS[3]))
        .when(host == "", F.lit(REJECT_REASONS[4]))
    )
    return parsed.select(
        "uid", "ts", "url", uid.alias("_uid"), strip_www(host).alias("_domain"), reason.alias("_reason")
    )


def clean_click_log(raw: DataFrame) -> DataFrame:
    """``(uid bigint, domain string)`` for every click that passes all checks."""
    return (
        _checked(raw)
        .where(F.col("_reason").isNull())
        .select(F.col("_uid").alias("uid"), F.col("_domain").alias("domain"))
    )


def click_log_rejects(raw: DataFrame) -> DataFrame:
    """The raw lines cleaning drops, with the first reason each one fails."""
    return (
        _checked(raw)
        .where(F.col("_reason").isNotNull())
        .select("uid", "ts", "url", F.col("_reason").alias("reason"))
    )


def cohort_members(ids: DataFrame, column: str = "uid") -> DataFrame:
    """Distinct numeric ids of an audience cohort; non-numeric ids are ignored."""
    parsed = parse_int64(F.col(column)).alias("uid")
    return ids.select(parsed).where(F.col("uid").isNotNull()).distinct()


def _cohort_counts(clicks: DataFrame, cohort: DataFrame, key: str) -> DataFrame:
    """Per ``key``: clicks by cohort members (``cohort_visits``) and all clicks (``visits``).

    A small cohort is broadcast to the click tasks and each task pre-aggregates by
    ``key``. A large cohort is joined after pre-aggregating clicks by (uid, key),
    which collapses the rows of very active users (crawlers) before the shuffle on uid.
    """
    members = cohort.select("uid").withColumn("_member", F.lit(True))
    small = broadcast_if_small(members, COHORT_BROADCAST_ROWS)
    if small is not members:
        tagged = clicks.join(small, "uid", "left").select(
            key, F.lit(1).cast("bigint").alias("_n"), "_member"
        )
    else:
        per_user = clicks.groupBy("uid", key).agg(F.count("*").alias("_n"))
        tagged = per_user.join(members, "uid", "left").select(key, "_n", "_member")
    return tagged.groupBy(key).agg(
        F.sum(F.when(F.col("_member"), F.col("_n")).otherwise(0)).cast("bigint").alias("cohort_visits"),
        F.sum("_n").cast("bigint").alias("visits"),
    )


def relevance_scores(counts: DataFrame, key: str) -> DataFrame:
    """Add ``relevance`` to per-key cohort counts; keys without cohort clicks are dropped.

    The per-key counts (one row per key) are checkpointed to the shared checkpoint
    folder first, so the clicks are scanned once: both the scores and the cohort total
    ``A`` (a scalar subquery, never a driver-side loop) read the stored counts.
    """
    positive = counts.checkpoint(eager=True).where(F.col("cohort_visits") > 0)
    total = positive.select(F.sum("cohort_visits")).scalar()
    return positive.select(
        key,
        "cohort_visits",
        "visits",
        relevance(F.col("cohort_visits"), F.col("visits"), total).alias("relevance"),
    )


def domain_relevance_scores(clicks: DataFrame, cohort: DataFrame) -> DataFrame:
    """Every domain the cohort clicked, with its counts and relevance."""
    return relevance_scores(_cohort_counts(clicks, cohort, "domain"), "domain")


def top_relevant(scores: DataFrame, key: str = "domain", k: int = 200) -> DataFrame:
    """The ``k`` most relevant keys, by relevance descending, then key ascending."""
    return scores.orderBy(F.col("relevance").desc(), F.col(key).asc()).limit(k).select(
        key, "relevance"
    )


def category_relevance_scores(
    clicks: DataFrame, cohort: DataFrame, categories: DataFrame
) -> DataFrame:
    """Relevance of web categories, pooling clicks on all domains of a category.

    A click's category is the one of its domain lower-cased; uncategorised clicks are
    left out. The category table has one row per domain and does not grow with the
    logs, so it is broadcast once its size is checked.
    """
    cats = broadcast_if_small(
        categories.select(F.col("domain").alias("_cat_domain"), "category")
    )
    categorised = clicks.join(cats, F.lower(F.col("domain")) == F.col("_cat_domain"), "inner")
    counts = _cohort_counts(categorised.select("uid", "category"), cohort, "category")
    return relevance_scores(counts, "category")


def click_domain_visits(clicks: DataFrame) -> DataFrame:
    """Per domain: clean clicks and distinct clicking users."""
    return clicks.groupBy("domain").agg(
        F.count("*").alias("visits"), F.count_distinct("uid").alias("users")
    )


def domain_relevance(clicks: DataFrame, cohort: DataFrame, k: int = 200) -> DataFrame:
    """The ``k`` domains most characteristic of the cohort: ``(domain, relevance)``."""
    return top_relevant(domain_relevance_scores(clicks, cohort), "domain", k)
