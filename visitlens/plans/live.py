"""Jobs against live services: Kafka topics, Cassandra, Elasticsearch and a database.

These run the same operators as the table-folder jobs; only the sources and sinks
differ. Connection settings always come from the caller, and the Kafka, Cassandra
and Elasticsearch Spark connectors must be on the cluster's class path.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from visitlens.operators import mart as mart_ops
from visitlens.operators import shop as shop_ops
from visitlens.operators.weblogs import web_category_counts
from visitlens.sources import read_json_lines, schemas
from visitlens.sources.messages import encode_messages, kafka_writer_options, read_kafka, read_kafka_stream
from visitlens.sources.stores import (
    elasticsearch_options,
    read_cassandra,
    read_elasticsearch,
    read_jdbc_query,
    write_jdbc,
)
from visitlens.streaming import shop as shop_stream
from visitlens.streaming import weblogs as web_stream
from visitlens.streaming.io import MAX_OFFSETS_PER_TRIGGER, start


def route_topic(
    spark: SparkSession,
    servers: str,
    topic: str,
    prefix: str,
    start_at: str | Mapping[int, int] = "earliest",
    dynamic_overwrite: bool = False,
    tz: str = "UTC",
    partitions: int | None = None,
) -> None:
    """Read the shop topic from a start position and route views and buys by day.

    With the topic's number of ``partitions``, Kafka sends no message before the start position.
    """
    messages = read_kafka(spark, servers, topic, start_at, partitions=partitions)
    routed = shop_ops.route_events(shop_ops.decode_shop_messages(messages), tz=tz)
    shop_ops.write_routes(routed, prefix, dynamic_overwrite=dynamic_overwrite)


def start_routing_stream(
    spark: SparkSession, servers: str, topic: str, prefix: str, checkpoint: str
) -> list[StreamingQuery]:
    """Route the shop topic continuously; resumes from its checkpoint after a stop."""
    messages = read_kafka_stream(spark, servers, topic, MAX_OFFSETS_PER_TRIGGER)
    return shop_stream.start_routing(messages, prefix, checkpoint)


def start_unique_events(
    spark: SparkSession,
    servers: str,
    topic: str,
    table: str,
    checkpoint: str,
    start_at: str | Mapping[int, int] = "earliest",
    partitions: int | None = None,
) -> StreamingQuery:
    """Load each event of the topic once into a Parquet table partitioned by day."""
    messages = read_kafka_stream(spark, servers, topic, MAX_OFFSETS_PER_TRIGGER, start=start_at, partitions=partitions)
    return start(shop_stream.unique_events(messages), checkpoint, path=table, partition_by=["date"])


def start_hourly_sales(
    spark: SparkSession,
    servers: str,
    topic: str,
    output_topic: str,
    checkpoint: str,
    watermark: str = "1 hour",
) -> StreamingQuery:
    """Publish hourly sales as JSON messages whenever a window changes (update mode)."""
    messages = read_kafka_stream(spark, servers, topic, MAX_OFFSETS_PER_TRIGGER)
    values = shop_stream.sales_messages(shop_stream.hourly_sales(messages, watermark))
    return start(
        values, checkpoint, "update", sink_format="kafka", options=kafka_writer_options(servers, output_topic)
    )


def start_cart_reminders(
    spark: SparkSession, servers: str, topic: str, output_topic: str, checkpoint: str
) -> StreamingQuery:
    """Publish a JSON message for each cart whose user buys nothing for a day."""
    messages = read_kafka_stream(spark, servers, topic, MAX_OFFSETS_PER_TRIGGER)
    values = encode_messages(shop_stream.abandoned_carts(messages))
    return start(values, checkpoint, sink_format="kafka", options=kafka_writer_options(servers, output_topic))


def weblog_messages(messages: DataFrame) -> DataFrame:
    """Decode web-log messages ``{uid, visits: [{url, timestamp}]}``."""
    return messages.select(F.from_json(F.col("value"), schemas.WEBLOGS).alias("m")).select("m.*")


def start_weblog_scoring(
    spark: SparkSession,
    model_path: str,
    servers: str,
    input_topic: str,
    output_topic: str,
    checkpoint: str,
    stateless: bool = False,
) -> StreamingQuery:
    """Publish ``{uid, gender_age}`` predictions for a web-log topic.

    By default each user is re-scored on the running bag of all their domains; with
    ``stateless`` every message is scored on its own visits and no state is kept.
    """
    model = PipelineModel.load(model_path)
    logs = weblog_messages(read_kafka_stream(spark, servers, input_topic, MAX_OFFSETS_PER_TRIGGER))
    if stateless:
        scored, mode = web_stream.score_each_message(model, logs), "append"
    else:
        scored, mode = web_stream.score_running_bags(model, logs), "update"
    values = scored.select(F.to_json(F.struct("uid", "gender_age")).alias("value"))
    return start(values, checkpoint, mode, sink_format="kafka", options=kafka_writer_options(servers, output_topic))


def client_mart_from_stores(
    spark: SparkSession,
    cassandra: Mapping[str, str],
    elasticsearch: Mapping[str, str],
    jdbc_url: str,
    jdbc_properties: Mapping[str, str],
    weblogs_path: str,
    output_table: str,
    categories_query: str = "SELECT domain, category FROM domain_cats",
) -> DataFrame:
    """Assemble the client mart from its stores and load it into a relational table.

    ``cassandra`` holds ``keyspace`` and ``table`` of the clients; ``elasticsearch``
    holds ``nodes``, ``index`` (a pattern such as ``visits*``) and optional
    ``user``/``password``; domain categories come from ``categories_query``. The
    target table must not exist yet.
    """
    clients = read_cassandra(spark, cassandra["keyspace"], cassandra["table"]).select("uid", "gender", "age")
    es_opts = elasticsearch_options(
        elasticsearch["nodes"], elasticsearch.get("user"), elasticsearch.get("password")
    )
    shop = read_elasticsearch(spark, elasticsearch["index"], es_opts).select("uid", "category")
    categories = read_jdbc_query(spark, jdbc_url, categories_query, jdbc_properties)
    logs = read_json_lines(spark, weblogs_path, schemas.WEBLOGS)
    counts = mart_ops.mart_counts(mart_ops.shop_category_counts(shop), web_category_counts(logs, categories))
    mart = mart_ops.client_mart(mart_ops.client_age_bands(clients), counts)
    write_jdbc(mart, jdbc_url, output_table, jdbc_properties)
    return mart
