"""Film recommendations from a factorised matrix of users' ratings."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.functions import parse_int64

# Numbering spreads ids over this many groups; only the group sizes are ever summed in one task.
NUMBERING_GROUPS = 4096


def numbered(values: DataFrame, column: str, name: str) -> DataFrame:
    """Each distinct value of ``column`` with a whole number of its own as ``name``, from 0 without gaps."""
    spread = values.select(column).distinct().withColumn("_group", F.pmod(F.xxhash64(column), F.lit(NUMBERING_GROUPS)))
    sizes = spread.groupBy("_group").agg(F.count("*").alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_group")) - F.col("_size")
    starts = F.broadcast(sizes.select("_group", before.alias("_start")))
    place = F.row_number().over(Window.partitionBy("_group").orderBy(column)) - 1
    return spread.withColumn("_place", place).join(starts, "_group").select(column, (F.col("_start") + F.col("_place")).cast("int").alias(name))


def user_film_ratings(ratings: DataFrame) -> DataFrame:
    """``(user, film, rating)`` with numbered users and films next to their ids.

    Ratings that aren't whole numbers are left out. If a user rated a film more than once, the mean counts.
    """
    rated = (
        ratings.select("user_id", "film_id", parse_int64("rating").cast("double").alias("rating"))
        .where("rating IS NOT NULL AND user_id IS NOT NULL AND film_id IS NOT NULL")
        .groupBy("user_id", "film_id")
        .agg(F.avg("rating").alias("rating"))
        .checkpoint(eager=True)
    )
    films = numbered(rated, "film_id", "film")
    users = numbered(rated, "user_id", "user")
    return rated.join(users, "user_id").join(films, "film_id").checkpoint(eager=True)


def fit_tastes(rated: DataFrame, rank: int = 10, iterations: int = 10, reg: float = 0.1, seed: int = 7) -> ALSModel:
    """Taste factors of users and films by alternating least squares."""
    als = ALS(rank=rank, maxIter=iterations, regParam=reg, userCol="user", itemCol="film", ratingCol="rating", seed=seed)
    return als.fit(rated)


def unrated_films(model: ALSModel, rated: DataFrame, k: int = 10) -> DataFrame:
    """Per user the ``k`` films with the highest predicted rating that the user hasn't rated, ranked from 1.

    A user with ``n`` rated films needs the best ``k + n`` of all films, as the rated ones go.
    Users are asked for together if their ``n`` has the same power of four above it, so lists
    stay in proportion to what users rated.
    """
    sizes = rated.groupBy("user").agg(F.count("*").alias("_n"))
    sizes = sizes.select("user", F.ceil(F.log2("_n") / 2).cast("int").alias("_power")).checkpoint(eager=True)
    powers = sorted(r[0] for r in sizes.select("_power").distinct().collect())
    lists = [model.recommendForUserSubset(sizes.where(F.col("_power") == p).select("user"), k + 4**p) for p in powers]
    if not lists:
        return rated.select("user_id", F.lit(0).alias("rank"), "film_id", F.col("rating").alias("score"))
    best = reduce(DataFrame.union, lists).select("user", F.explode("recommendations").alias("_r")).select("user", "_r.film", F.col("_r.rating").cast("double").alias("score"))
    best = best.join(rated.select("user", "film"), ["user", "film"], "left_anti")
    order = Window.partitionBy("user").orderBy(F.col("score").desc(), "film")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    users, films = rated.select("user", "user_id").distinct(), rated.select("film", "film_id").distinct()
    return ranked.join(users, "user").join(films, "film").select("user_id", "rank", "film_id", "score")
