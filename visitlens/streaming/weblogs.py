"""Streaming web-log jobs: running domain bags, scoring and domain traffic.

Running bags keep one state row per user with no watermark, so state grows with the
number of users and with each user's history; :func:`score_each_message` is the
bounded alternative, scoring every message on its own visits with no state.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.functions import web_domain
from visitlens.operators import classifier as clf
from visitlens.operators.weblogs import flatten_visits


def running_bags(logs: DataFrame) -> DataFrame:
    """Per uid, every non-null domain of all its visits so far.

    Rows with null or empty visit arrays add nothing; a user whose visits give no
    domain has an empty bag; a null uid is a group of its own.
    """
    visits = logs.select("uid", F.explode("visits").alias("_v"))
    return visits.groupBy("uid").agg(
        F.array_sort(F.collect_list(web_domain(F.col("_v.url")))).alias("domains")
    )


def score_running_bags(model: PipelineModel, logs: DataFrame) -> DataFrame:
    """``(uid, gender_age)`` re-scored whenever a user's running bag changes."""
    return clf.predict(model, running_bags(logs), ["uid"])


def message_bag(visits_col: str = "visits"):
    """The sorted bag of non-null domains of one row's visits (empty without visits)."""
    domains = F.transform(
        F.coalesce(F.col(visits_col), F.array()), lambda v: web_domain(v["url"])
    )
    return F.array_sort(F.filter(domains, lambda d: d.isNotNull()))


def score_each_message(model: PipelineModel, logs: DataFrame) -> DataFrame:
    """``(uid, gender_age)`` for every message, on that message's visits only."""
    bags = logs.select("uid", message_bag().alias("domains"))
    return clf.predict(model, bags, ["uid"])


def domain_user_counts(logs: DataFrame) -> DataFrame:
    """Running valid visits per (domain, uid).

    Streaming aggregations cannot count distinct values, so the state is kept per
    domain and user; per-domain visits and users follow from the latest state with
    :func:`domain_visits`.
    """
    return flatten_visits(logs).groupBy("domain", "uid").agg(F.count("*").alias("visits"))


def domain_visits(domain_user_state: DataFrame) -> DataFrame:
    """Per domain: all visits and distinct users, from the (domain, uid) state."""
    return domain_user_state.groupBy("domain").agg(
        F.sum("visits").cast("bigint").alias("visits"), F.count("*").alias("users")
    )
