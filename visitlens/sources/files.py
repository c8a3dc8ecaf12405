"""File readers and writers: tables, delimited text, JSON lines and Parquet."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitlens.sources import schemas

# Inputs that also come as raw text (``<name>.tsv``) or as JSON lines (``<name>.json``).
RAW_TEXT = {"click_log": schemas.CLICK_LOG, "film_ratings": schemas.RATINGS}
RAW_JSON = {
    "weblogs": schemas.WEBLOGS,
    "labelled_weblogs": schemas.LABELLED_WEBLOGS,
    "dated_weblogs": schemas.DATED_WEBLOGS,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input from a folder: the Parquet table ``<name>.parquet`` or, without one, its raw form.

    Raw forms are ``click_log.tsv`` and ``film_ratings.tsv`` (tab-separated, no header, lines may
    lack fields), the web logs as JSON lines in ``<name>.json``, and the cohort document
    ``autousers.json``. So every job runs on raw files as well as on tables.
    """
    path = f"{folder.rstrip('/')}/{name}"
    try:
        return spark.read.parquet(f"{path}.parquet")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        if name in RAW_TEXT:
            return read_tsv(spark, f"{path}.tsv", RAW_TEXT[name])
        if name in RAW_JSON:
            return read_json_lines(spark, f"{path}.json", RAW_JSON[name])
        if name == "autousers":
            return read_cohort_document(spark, f"{path}.json")
        raise


# What a report writes for characters that would break its lines or fields.
TSV_ESCAPES = {"\\": "\\\\", "\t": "\\t", "\n": "\\n", "\r": "\\r"}


def read_tsv(spark: SparkSession, path: str, schema: T.StructType, escaped: bool = False) -> DataFrame:
    """Read headerless tab-separated text with a declared schema.

    Quotes carry no meaning. A missing field is null and an empty one is empty text;
    text that doesn't fit a numeric column is null. ``escaped`` undoes the escapes of
    :func:`write_tsv_report`.
    """
    fields = F.split("value", "\t", -1)
    columns = []
    for place, field in enumerate(schema.fields):
        text = F.get(fields, F.lit(place))
        if escaped:
            marked = F.replace(text, F.lit("\\\\"), F.lit("\0"))
            for plain, escape in list(TSV_ESCAPES.items())[1:]:
                marked = F.replace(marked, F.lit(escape), F.lit(plain))
            text = F.replace(marked, F.lit("\0"), F.lit("\\"))
        columns.append(text.try_cast(field.dataType).alias(field.name))
    return spark.read.text(path).select(columns)


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Ratings text: user id, film id, rating and epoch seconds, tab-separated."""
    return read_tsv(spark, path, schemas.RATINGS)


def read_click_log(spark: SparkSession, path: str) -> DataFrame:
    """Raw click log: uid, fractional epoch seconds and a form-encoded URL."""
    return read_tsv(spark, path, schemas.CLICK_LOG)


def read_cohort_document(spark: SparkSession, path: str) -> DataFrame:
    """Cohort JSON documents ``{"autousers": [ids...]}`` as one row per id."""
    docs = spark.read.schema(schemas.COHORT_DOCUMENT).option("multiLine", "true").json(path)
    return docs.select(F.explode("autousers").alias("uid"))


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON lines with a declared schema (web logs and their labelled or dated forms)."""
    return spark.read.schema(schema).json(path)


def write_json_report(df: DataFrame, path: str) -> None:
    """Write a small report as JSON, replacing an earlier one.

    Only for bounded results (a one-row report); everything lands in one file.
    """
    df.coalesce(1).write.mode("overwrite").json(path)


def write_tsv_report(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a bounded, ordered report as one headerless tab-separated part file.

    The caller sorts and limits the frame; a single partition keeps the rank order.
    Backslashes, tabs and line breaks in values are escaped with a backslash.
    """
    fields = []
    for name in df.columns:
        text = F.coalesce(F.col(name).cast("string"), F.lit(""))
        for plain, escape in TSV_ESCAPES.items():
            text = F.replace(text, F.lit(plain), F.lit(escape))
        fields.append(text)
    df.select(F.concat_ws("\t", *fields).alias("value")).coalesce(1).write.mode(mode).text(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write Parquet; by default the job fails if the target already exists."""
    df.write.mode(mode).parquet(path)


def write_quarantine(df: DataFrame, folder: str) -> DataFrame:
    """Write rejected rows to a new folder under ``folder`` and return this run's rows."""
    path = f"{folder.rstrip('/')}/run={uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
