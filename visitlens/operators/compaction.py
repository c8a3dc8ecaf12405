"""Fewer files for the closed days of continuously routed events.

A routing stream appends small JSON files under ``<prefix>/<route>/date_rep=<day>``. Compaction
writes the records of a closed day again, as few files, under ``<prefix>/compacted/<run>``, and
then lists the files that these replace in the table ``<prefix>/replaced``. That one append is
the commit: :func:`read_events` takes either all of the old files or all of the new ones, so a run
that stops half-way changes nothing. Replaced files stay where they are, and readers of the plain
folders go on as before; whoever owns the store may delete what :func:`replaced_files` lists.
Only one compaction may run on a prefix at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.operators.shop import ROUTES
from visitlens.sources import schemas

COMPACTED = "compacted"
REPLACED = "replaced"
REPLACED_SCHEMA = "run string, event_type string, file string"
_DAY = re.compile(r"/date_rep=(\d{8})/[^/]+$")


def replaced_files(spark: SparkSession, prefix: str) -> DataFrame:
    """Files that a compaction run has replaced: ``run``, ``event_type`` and ``file``."""
    try:
        return spark.read.schema(REPLACED_SCHEMA).parquet(f"{prefix.rstrip('/')}/{REPLACED}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], REPLACED_SCHEMA)


def _files(spark: SparkSession, folder: str) -> list[str]:
    """Committed files of a folder of routed events, none if it doesn't exist."""
    try:
        return [unquote(f) for f in spark.read.schema(schemas.ROUTED_EVENT).json(folder).inputFiles()]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def current_files(spark: SparkSession, prefix: str, route: str) -> list[str]:
    """The files that hold a route's records now, compacted ones instead of those they replace."""
    root = prefix.rstrip("/")
    gone = replaced_files(spark, prefix).where(F.col("event_type") == route)
    runs = sorted(r["run"] for r in gone.select("run").distinct().collect())
    files = _files(spark, f"{root}/{route}") + [f for run in runs for f in _files(spark, f"{root}/{COMPACTED}/{run}/{route}")]
    names = {r["file"] for r in gone.select("file").collect()}
    return [f for f in files if f not in names]


def _read(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    if not files:
        return spark.createDataFrame([], schemas.ROUTED_EVENT)
    return spark.read.schema(schemas.ROUTED_EVENT).json(list(files))


def read_events(spark: SparkSession, prefix: str, routes: Sequence[str] = ROUTES) -> DataFrame:
    """All routed events under ``prefix``, each once, from compacted files where there are some."""
    return reduce(DataFrame.unionByName, [_read(spark, current_files(spark, prefix, route)) for route in routes])


def closed_days(files: Sequence[str]) -> dict[str, list[str]]:
    """Files by day, without the newest day, which may still grow, and without records that have no day."""
    days: dict[str, list[str]] = {}
    for file in files:
        day = _DAY.search(file)
        if day:
            days.setdefault(day[1], []).append(file)
    return {day: held for day, held in days.items() if day < max(days)}


def compact(spark: SparkSession, prefix: str, routes: Sequence[str] = ROUTES) -> DataFrame:
    """Rewrite every closed day that has several files, some of them new, into few.

    Returns ``event_type``, ``date`` and ``records`` of every closed day, as read afterwards. Late
    events that reach a closed day after its compaction are merged by the next run.
    """
    root, run = prefix.rstrip("/"), uuid.uuid4().hex
    done = []
    for route in routes:
        days = closed_days(current_files(spark, prefix, route)).values()
        several = [held for held in days if len(held) > 1 and any(f"/{COMPACTED}/" not in f for f in held)]
        files = [f for held in several for f in held]
        if files:
            records = _read(spark, files).withColumn("date_rep", F.col("date")).hint("rebalance", "date_rep")
            records.write.partitionBy("date_rep").json(f"{root}/{COMPACTED}/{run}/{route}")
            done += [(run, route, f) for f in files]
    if done:
        # One part file, which appears at once: the commit.
        spark.createDataFrame(done, REPLACED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/{REPLACED}")
    closed = [f for route in routes for held in closed_days(current_files(spark, prefix, route)).values() for f in held]
    return _read(spark, closed).groupBy("event_type", "date").agg(F.count("*").alias("records"))
