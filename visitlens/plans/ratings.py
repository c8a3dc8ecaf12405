"""Film rating jobs over the ``film_ratings`` table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from visitlens.operators import ratings as ops
from visitlens.operators import recommend
from visitlens.session import fresh_path
from visitlens.sources import read_table, write_json_report

# Film reported when the caller names none.
DEFAULT_FILM = "1"

HISTOGRAM_SCHEMA = T.StructType(
    [
        T.StructField("hist_film", T.ArrayType(T.LongType())),
        T.StructField("hist_all", T.ArrayType(T.LongType())),
    ]
)


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "film_ratings")


def rating_histogram_report(
    spark: SparkSession, data_dir: str, film_id: str = DEFAULT_FILM, output: str | None = None
) -> DataFrame:
    """Write ``{hist_film, hist_all}`` as one JSON object, replacing an earlier report."""
    path = output or fresh_path(spark, "rating_histogram_report")
    write_json_report(ops.rating_histogram(_ratings(spark, data_dir), film_id), path)
    return spark.read.schema(HISTOGRAM_SCHEMA).json(path)


def rating_histogram_scaled(
    spark: SparkSession,
    data_dir: str,
    film_id: str = DEFAULT_FILM,
    scale: Sequence[str] = tuple(ops.DEFAULT_SCALE),
) -> DataFrame:
    """Histograms over a fixed rating scale, zero-filled."""
    return ops.rating_histogram(_ratings(spark, data_dir), film_id, list(scale))


def film_rating_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histograms of every film in long form."""
    return ops.film_rating_histograms(_ratings(spark, data_dir))


def film_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings, raters, mean rating and top-rating share per film."""
    return ops.film_rating_summary(_ratings(spark, data_dir))


RECOMMENDATION_SCHEMA = "user_id string, rank int, film_id string, score double"


def film_recommendations(spark: SparkSession, data_dir: str, model_path: str | None = None, k: int = 10) -> DataFrame:
    """The ``k`` unrated films with the highest predicted rating for each user.

    The fitted taste factors are saved under ``model_path``, replacing an earlier model, and the
    recommendations come from the saved model. The folder ``<model_path>_ids`` numbers its users and films.
    """
    path = model_path or fresh_path(spark, "film_tastes")
    rated = recommend.user_film_ratings(_ratings(spark, data_dir))
    if rated.isEmpty():
        return spark.createDataFrame([], RECOMMENDATION_SCHEMA)
    recommend.fit_tastes(rated).write().overwrite().save(path)
    rated.write.mode("overwrite").parquet(f"{path}_ids")
    return recommend.unrated_films(ALSModel.load(path), rated, k)


# --- DuckDB statements of the same results -------------------------------------------

_COUNTS_SQL = f"""
WITH c AS (
  SELECT rating, CAST(count(*) AS BIGINT) AS n_all,
    CAST(count(*) FILTER (WHERE film_id = '{DEFAULT_FILM}') AS BIGINT) AS n_film
  FROM film_ratings WHERE rating IS NOT NULL GROUP BY rating)
"""

RATING_HISTOGRAM_REPORT_SQL = (
    _COUNTS_SQL
    + """
SELECT coalesce(list(n_film ORDER BY TRY_CAST(rating AS BIGINT), rating) FILTER (WHERE n_film > 0),
                []::BIGINT[]) AS hist_film,
       coalesce(list(n_all ORDER BY TRY_CAST(rating AS BIGINT), rating), []::BIGINT[]) AS hist_all
FROM c
"""
)

RATING_HISTOGRAM_SCALED_SQL = (
    _COUNTS_SQL
    + """,
scale AS (SELECT * FROM (VALUES (1, '1'), (2, '2'), (3, '3'), (4, '4'), (5, '5')) s(i, rating))
SELECT list(coalesce(c.n_film, 0)::BIGINT ORDER BY s.i) AS hist_film,
       list(coalesce(c.n_all, 0)::BIGINT ORDER BY s.i) AS hist_all
FROM scale s LEFT JOIN c ON c.rating = s.rating
"""
)

FILM_RATING_HISTOGRAMS_SQL = """
SELECT film_id, rating, CAST(count(*) AS BIGINT) AS n FROM film_ratings
WHERE film_id IS NOT NULL AND rating IS NOT NULL GROUP BY film_id, rating
"""

FILM_RATING_SUMMARY_SQL = r"""
WITH r AS (
  SELECT film_id, user_id,
    CASE WHEN regexp_matches(trim(rating), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(rating) AS BIGINT) END AS r
  FROM film_ratings)
SELECT film_id, CAST(count(*) AS BIGINT) AS ratings, CAST(count(DISTINCT user_id) AS BIGINT) AS raters,
  avg(r::DOUBLE) AS mean_rating, avg(CASE WHEN r = 5 THEN 1.0 ELSE 0.0 END)::DOUBLE AS top_share
FROM r WHERE r IS NOT NULL GROUP BY film_id
"""
