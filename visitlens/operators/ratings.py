"""Film rating histograms and summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.functions import parse_int64

# The rating scale of the film ratings, lowest first.
DEFAULT_SCALE = ["1", "2", "3", "4", "5"]


def rating_counts(ratings: DataFrame, film_id: str) -> DataFrame:
    """Per rating value: all rows and rows of ``film_id``; one small row per value."""
    return (
        ratings.where(F.col("rating").isNotNull())
        .groupBy("rating")
        .agg(
            F.count("*").alias("n_all"),
            F.count_if(F.coalesce(F.col("film_id") == F.lit(film_id), F.lit(False))).alias("n_film"),
        )
    )


def rating_histogram(
    ratings: DataFrame, film_id: str, scale: Sequence[str] | None = None
) -> DataFrame:
    """One row ``(hist_film, hist_all)`` of counts per rating value.

    Without a scale, the arrays list the values that occur, in ascending order
    (numeric where the values are numbers); ``hist_film`` lists only the values the
    film has. With a scale, both arrays have one entry per scale value, zero when
    nothing matches, and values outside the scale are not counted. The grouped input
    has one row per distinct rating value, so the final single-row step is bounded.
    """
    counts = rating_counts(ratings, film_id)
    if scale is None:
        keyed = counts.select(
            F.struct(
                parse_int64("rating").alias("k_num"),
                F.col("rating").alias("k"),
                "n_all",
                "n_film",
            ).alias("e")
        )
        entries = F.array_sort(F.collect_list("e"))
        return keyed.agg(entries.alias("_e")).select(
            F.transform(F.filter("_e", lambda e: e["n_film"] > 0), lambda e: e["n_film"]).alias("hist_film"),
            F.transform("_e", lambda e: e["n_all"]).alias("hist_all"),
        )
    lookup = counts.agg(
        F.map_from_entries(F.collect_list(F.struct("rating", F.struct("n_all", "n_film")))).alias("_m")
    )
    scale_arr = F.array(*[F.lit(s) for s in scale])

    def pick(field: str):
        return F.transform(
            scale_arr, lambda s: F.coalesce(F.try_element_at("_m", s)[field], F.lit(0).cast("bigint"))
        )

    return lookup.select(pick("n_film").alias("hist_film"), pick("n_all").alias("hist_all"))


def film_rating_histograms(ratings: DataFrame) -> DataFrame:
    """Long-form histograms of every film: ``(film_id, rating, n)``."""
    return (
        ratings.where(F.col("film_id").isNotNull() & F.col("rating").isNotNull())
        .groupBy("film_id", "rating")
        .agg(F.count("*").alias("n"))
    )


def film_rating_summary(ratings: DataFrame, top_rating: int = 5) -> DataFrame:
    """Per film: ratings, distinct raters, mean rating and share of top ratings."""
    rated = ratings.select("film_id", "user_id", parse_int64("rating").alias("_r")).where(
        F.col("_r").isNotNull()
    )
    return rated.groupBy("film_id").agg(
        F.count("*").alias("ratings"),
        F.count_distinct("user_id").alias("raters"),
        F.avg(F.col("_r").cast("double")).alias("mean_rating"),
        F.avg(F.when(F.col("_r") == top_rating, 1.0).otherwise(0.0)).alias("top_share"),
    )
