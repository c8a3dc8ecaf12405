"""Stream sources, sinks and query control.

Topics are read with the Kafka source (see :mod:`visitlens.sources.messages`); a folder
of Parquet or JSON files with the same columns stands in for a topic where no broker
is available. Results that change over time (update mode) go through
:func:`batch_folders`: every micro-batch is written to its own folder, replacing that
folder when a batch is replayed after a failure, so the output holds each batch once
and :func:`latest_rows` can recover the last version of every key.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

# Micro-batch interval and per-trigger offset cap of the live jobs.
DEFAULT_TRIGGER = {"processingTime": "5 seconds"}
MAX_OFFSETS_PER_TRIGGER = 5000

BATCH_COLUMN = "batch_id"


def _single_file_glob(path: str) -> str:
    """A glob that matches exactly ``path`` (the file source lists directories)."""
    return f"{path[:-1]}[{path[-1]}]"


def file_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    file_format: str = "parquet",
    max_files_per_trigger: int | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Stream the files of a folder (or one file) in arrival order."""
    reader = spark.readStream.schema(schema).format(file_format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(_single_file_glob(path) if single_file else path)


def table_stream(
    spark: SparkSession, folder: str, name: str, schema: T.StructType
) -> DataFrame:
    """Stream the Parquet table ``<folder>/<name>.parquet`` as a source."""
    return file_stream(spark, f"{folder.rstrip('/')}/{name}.parquet", schema, single_file=True)


def batch_folders(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer that stores batch ``i`` under ``<path>/batch_id=i``.

    Replaying a batch replaces its folder, so a restart never duplicates rows.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH_COLUMN}={batch_id}")

    return write


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows written by :func:`batch_folders`, with their ``batch_id``."""
    full = T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())])
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException:
        # No micro-batch has written anything yet.
        return spark.createDataFrame([], full)


def latest_rows(batches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The last emitted version of every key: the row of its highest batch id.

    One aggregation with ``max_by``; keys may be null.
    """
    values = [c for c in batches.columns if c not in keys and c != BATCH_COLUMN]
    latest = batches.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v")
    )
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def start(
    df: DataFrame,
    checkpoint: str,
    output_mode: str = "append",
    foreach_batch: Callable[[DataFrame, int], None] | None = None,
    sink_format: str | None = None,
    path: str | None = None,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
    trigger: Mapping[str, object] | None = None,
) -> StreamingQuery:
    """Start a checkpointed streaming query; by default in 5-second micro-batches."""
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or DEFAULT_TRIGGER))
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if foreach_batch is not None:
        return writer.foreachBatch(foreach_batch).start()
    writer = writer.format(sink_format or "parquet")
    return writer.start(path) if path else writer.start()


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its error, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


CAUGHT_UP = {"availableNow": True}
