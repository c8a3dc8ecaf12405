"""Message topics: decoding, encoding, start positions and Kafka options.

Shop events arrive as JSON text in a ``value`` column next to their topic position
(``kafka_partition``, ``kafka_offset``). Decoding is strict per field: a field that is
missing, JSON null or of the wrong JSON type decodes to null without affecting the
other fields, and a value that is not one whole JSON object decodes to all nulls.
The check runs on Spark's VARIANT form of the JSON, inside the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitlens.sources import schemas

_VARIANT_KIND = {
    T.StringType(): ("STRING", "string"),
    T.LongType(): ("BIGINT", "bigint"),
}


def typed_field(obj: Column, name: str, data_type: T.DataType) -> Column:
    """Field ``name`` of a parsed object when its JSON type matches, else null."""
    variant_type, sql_type = _VARIANT_KIND[data_type]
    field = F.try_variant_get(obj, f"$.{name}", "variant")
    return F.when(
        F.schema_of_variant(field) == F.lit(variant_type),
        F.try_variant_get(field, "$", sql_type),
    )


def parse_once(df: DataFrame, keep: list[str], parsed: Column, name: str) -> DataFrame:
    """``keep`` columns plus ``parsed`` evaluated exactly once per row, as ``name``.

    Catalyst moves later filters below projections by copying the projected
    expressions into the filter, where they are evaluated again for every reference.
    A one-element ``explode`` is a boundary filters are not moved across, so an
    expensive parse stays a single evaluation however often its result is used.
    """
    return df.select(*keep, F.explode(F.array(parsed)).alias(name))


def decode_messages(
    messages: DataFrame,
    schema: T.StructType = schemas.SHOP_EVENT,
    keep: tuple[str, ...] = ("kafka_partition", "kafka_offset"),
) -> DataFrame:
    """Decode the ``value`` column into the schema's fields, keeping ``keep`` columns.

    The JSON text is parsed once per message; the typed fields are read from the
    parsed value.
    """
    kept = [c for c in keep if c in messages.columns]
    obj = F.col("_obj")
    return parsed_objects(messages, kept).select(
        *kept, *[typed_field(obj, f.name, f.dataType).alias(f.name) for f in schema.fields]
    )


def parsed_objects(messages: DataFrame, keep: list[str], value: str = "value") -> DataFrame:
    """``keep`` columns plus ``_obj``: the message parsed once, null unless it is one
    whole JSON object.

    The parser stops after the first value, so the text is parsed as the first element
    of an array with a marker behind it: the marker is second only if one value fills the
    whole text. Repeated fields don't make a message bad; the last one counts.
    """
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.col(value)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(', "end"]')))

    def first_if_whole(values: Column) -> Column:
        second, third = F.try_variant_get(values, "$[1]", "string"), F.try_variant_get(values, "$[2]", "variant")
        return F.when((second == "end") & third.isNull(), F.try_variant_get(values, "$[0]", "variant"))

    checked = F.transform(F.array(F.when(text.rlike(r"^\s*\{"), wrapped)), first_if_whole)
    return messages.select(*keep, F.explode(checked).alias("_obj"))


def encode_messages(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Encode rows as JSON text in a ``value`` column; null fields are left out."""
    cols = columns or df.columns
    return df.select(F.to_json(F.struct(*[F.col(c) for c in cols])).alias("value"))


def from_position(
    messages: DataFrame, start: str | Mapping[int, int] = "earliest"
) -> DataFrame:
    """Messages at or after a start position.

    ``start`` is ``"earliest"`` or a mapping from partition to its first offset;
    partitions that are not listed are read from the earliest offset.
    """
    if start == "earliest":
        return messages
    if not isinstance(start, Mapping):
        raise ValueError("start must be 'earliest' or a mapping of partition to offset")
    cond = None
    for partition, offset in start.items():
        c = (F.col("kafka_partition") == int(partition)) & (F.col("kafka_offset") < int(offset))
        cond = c if cond is None else cond | c
    return messages if cond is None else messages.where(~cond)


def kafka_starting_offsets(topic: str, start: str | Mapping[int, int], partitions: int = 0) -> str:
    """Kafka ``startingOffsets`` option for a start position.

    Kafka reads need an offset for every partition of the topic. Of its first
    ``partitions`` partitions, those that ``start`` leaves out begin at the earliest offset.
    """
    if start == "earliest":
        return "earliest"
    import json

    earliest = {str(p): -2 for p in range(partitions)}
    return json.dumps({topic: earliest | {str(p): int(o) for p, o in start.items()}})


def _kafka_frame(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("value").cast("string").alias("value"),
    )


def read_kafka(
    spark: SparkSession,
    servers: str,
    topic: str,
    start: str | Mapping[int, int] = "earliest",
    options: Mapping[str, str] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Bounded read of a Kafka topic from a start position to its end.

    Partitions that ``start`` leaves out are read from their earliest offset. With the
    topic's number of ``partitions``, Kafka sends only what is asked for; without it, the
    whole topic is read and earlier messages are filtered out.
    """
    offsets = "earliest" if partitions is None else kafka_starting_offsets(topic, start, partitions)
    reader = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", offsets)
        .option("endingOffsets", "latest")
        .option("failOnDataLoss", "false")
    )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return from_position(_kafka_frame(reader.load()), start)


def read_kafka_stream(
    spark: SparkSession,
    servers: str,
    topic: str,
    max_offsets_per_trigger: int = 5000,
    options: Mapping[str, str] | None = None,
    start: str | Mapping[int, int] = "earliest",
    partitions: int | None = None,
) -> DataFrame:
    """Stream a Kafka topic, a bounded number of offsets per trigger.

    It begins at the earliest offset or at a start position, as :func:`read_kafka` does.
    """
    offsets = "earliest" if partitions is None else kafka_starting_offsets(topic, start, partitions)
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", offsets)
        .option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        .option("failOnDataLoss", "false")
    )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return from_position(_kafka_frame(reader.load()), start)


def kafka_writer_options(servers: str, topic: str) -> dict[str, str]:
    """Options of a Kafka sink for frames with a ``value`` column and no key."""
    return {"kafka.bootstrap.servers": servers, "topic": topic}
