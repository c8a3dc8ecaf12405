"""Streaming jobs, run over a table folder as a stand-in for the topics.

Each job reads its table as a file stream, runs the same streaming query a live
deployment runs on Kafka (only the source, sink and trigger differ), processes
everything available with a checkpoint under the shared folder, and returns the
final state of its output: for update-mode queries, the last row emitted per key.
Pass ``checkpoint`` and ``output`` to resume an earlier run; a restart neither
skips nor repeats input.

For a live deployment, read the topic with
:func:`visitlens.sources.messages.read_kafka_stream` and publish with :func:`publish`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from visitlens.operators import shop as shop_ops
from visitlens.plans.classifier import fit_and_save
from visitlens.plans.matrix import USER_ITEM_COUNTS_SQL
from visitlens.plans.shop import (
    HOURLY_SALES_BY_CATEGORY_SQL,
    HOURLY_SALES_METRICS_SQL,
    ROUTE_SHOP_EVENTS_SQL,
    _DECODED_SQL,
)
from visitlens.plans.weblogs import _VALID_VISITS_SQL
from visitlens.session import fresh_path
from visitlens.sources import schemas
from visitlens.sources.messages import encode_messages, from_position, kafka_writer_options
from visitlens.streaming import shop as shop_stream
from visitlens.streaming import weblogs as web_stream
from visitlens.streaming.io import (
    CAUGHT_UP,
    batch_folders,
    latest_rows,
    read_batches,
    run_until_caught_up,
    start,
    table_stream,
)

HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("start_ts", T.LongType()),
        T.StructField("end_ts", T.LongType()),
        T.StructField("revenue", T.LongType()),
        T.StructField("visitors", T.LongType()),
        T.StructField("purchases", T.LongType()),
        T.StructField("aov", T.DoubleType()),
    ]
)

SCORE_SCHEMA = T.StructType(
    [T.StructField("uid", T.StringType()), T.StructField("gender_age", T.StringType())]
)


def publish(
    values: DataFrame, servers: str, topic: str, checkpoint: str, output_mode: str = "update"
) -> StreamingQuery:
    """Publish a frame of JSON ``value`` strings to a Kafka topic, without keys."""
    return start(
        values, checkpoint, output_mode, sink_format="kafka", options=kafka_writer_options(servers, topic)
    )


def _paths(spark: SparkSession, label: str, output: str | None, checkpoint: str | None):
    base = fresh_path(spark, label)
    return output or f"{base}/out", checkpoint or f"{base}/checkpoint"


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_stream(spark, data_dir, "shop_messages", schemas.MESSAGE)


def _weblogs(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_stream(spark, data_dir, "weblogs", schemas.WEBLOGS)


def _run_update(df: DataFrame, out: str, checkpoint: str, mode: str = "update") -> None:
    run_until_caught_up(start(df, checkpoint, mode, foreach_batch=batch_folders(out), trigger=CAUGHT_UP))


def hourly_sales_stream(
    spark: SparkSession, data_dir: str, output: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Hourly sales with a one-hour watermark, published as JSON messages on change."""
    out, cp = _paths(spark, "hourly_sales_stream", output, checkpoint)
    values = shop_stream.sales_messages(shop_stream.hourly_sales(_messages(spark, data_dir)))
    _run_update(values, out, cp)
    messages = read_batches(spark, out, T.StructType([T.StructField("value", T.StringType())]))
    parsed = messages.select(F.from_json("value", HOURLY_SCHEMA).alias("m"), "batch_id").select(
        "m.*", "batch_id"
    )
    return latest_rows(parsed, ["start_ts"]).select(*HOURLY_SCHEMA.fieldNames())


def hourly_sales_by_category_stream(
    spark: SparkSession, data_dir: str, output: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Hourly sales per shop category with a one-hour watermark, in update mode."""
    out, cp = _paths(spark, "hourly_sales_by_category_stream", output, checkpoint)
    hourly = shop_stream.hourly_sales(_messages(spark, data_dir), by_category=True)
    _run_update(hourly, out, cp)
    return latest_rows(read_batches(spark, out, hourly.schema), ["start_ts", "shop_category"])


def route_shop_events_stream(
    spark: SparkSession, data_dir: str, prefix: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Route views and buys continuously into date-partitioned JSON folders."""
    out, cp = _paths(spark, "routed_events_stream", prefix, checkpoint)
    for query in shop_stream.start_routing(_messages(spark, data_dir), out, cp, trigger=CAUGHT_UP):
        run_until_caught_up(query)
    return shop_ops.read_routes(spark, out)


def unique_shop_events_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    start_at: str | Mapping[int, int] = "earliest",
) -> DataFrame:
    """Load each event of the topic once into a table partitioned by ``date``.

    ``start_at`` may give the first offset of some partitions; the others start at the earliest.
    """
    out, cp = _paths(spark, "unique_shop_events", output, checkpoint)
    events = shop_stream.unique_events(from_position(_messages(spark, data_dir), start_at))
    run_until_caught_up(start(events, cp, "append", sink_format="parquet", path=out, partition_by=["date"], trigger=CAUGHT_UP))
    return spark.read.schema(schemas.ROUTED_EVENT).parquet(out)


def abandoned_carts_stream(
    spark: SparkSession, data_dir: str, output: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """A JSON message for each item left in a cart by a user who then buys nothing for a day."""
    out, cp = _paths(spark, "abandoned_carts_stream", output, checkpoint)
    carts = shop_stream.abandoned_carts(_messages(spark, data_dir))
    _run_update(encode_messages(carts), out, cp, "append")
    messages = read_batches(spark, out, T.StructType([T.StructField("value", T.StringType())]))
    return messages.select(F.from_json("value", carts.schema).alias("m")).select("m.*")


def user_item_counts_stream(
    spark: SparkSession, data_dir: str, output: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Running per-user item view and buy counts."""
    out, cp = _paths(spark, "user_item_counts_stream", output, checkpoint)
    counts = shop_stream.item_counts(_messages(spark, data_dir))
    _run_update(counts, out, cp)
    return latest_rows(read_batches(spark, out, counts.schema), ["uid", "feature"])


def running_domain_bags_stream(
    spark: SparkSession, data_dir: str, output: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Every user's growing bag of visited domains."""
    out, cp = _paths(spark, "running_domain_bags_stream", output, checkpoint)
    bags = web_stream.running_bags(_weblogs(spark, data_dir))
    _run_update(bags, out, cp)
    return latest_rows(read_batches(spark, out, bags.schema), ["uid"])


def domain_visits_stream(
    spark: SparkSession, data_dir: str, output: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Running visits and distinct users per domain."""
    out, cp = _paths(spark, "domain_visits_stream", output, checkpoint)
    state = web_stream.domain_user_counts(_weblogs(spark, data_dir))
    _run_update(state, out, cp)
    return web_stream.domain_visits(latest_rows(read_batches(spark, out, state.schema), ["domain", "uid"]))


def _model(spark: SparkSession, data_dir: str, model_path: str | None) -> PipelineModel:
    return PipelineModel.load(model_path) if model_path else fit_and_save(spark, data_dir)


def score_weblog_stream(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    output: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Publish ``{uid, gender_age}`` whenever a user's running bag changes."""
    out, cp = _paths(spark, "score_weblog_stream", output, checkpoint)
    model = _model(spark, data_dir, model_path)
    scored = web_stream.score_running_bags(model, _weblogs(spark, data_dir))
    values = scored.select(F.to_json(F.struct("uid", "gender_age")).alias("value"))
    _run_update(values, out, cp)
    messages = read_batches(spark, out, T.StructType([T.StructField("value", T.StringType())]))
    parsed = messages.select(F.from_json("value", SCORE_SCHEMA).alias("m"), "batch_id").select(
        "m.*", "batch_id"
    )
    return latest_rows(parsed, ["uid"])


def score_weblogs_stateless_stream(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    output: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Score every message on its own visits, with no per-user state."""
    out, cp = _paths(spark, "score_weblogs_stateless_stream", output, checkpoint)
    model = _model(spark, data_dir, model_path)
    scored = web_stream.score_each_message(model, _weblogs(spark, data_dir))
    run_until_caught_up(start(scored, cp, "append", sink_format="parquet", path=out, trigger=CAUGHT_UP))
    return spark.read.schema(SCORE_SCHEMA).parquet(out)


# --- DuckDB statements of the same results -------------------------------------------
# Read in one trigger, nothing falls behind the watermark, so each stream's final
# state equals the batch result over the whole table.

HOURLY_SALES_STREAM_SQL = HOURLY_SALES_METRICS_SQL
HOURLY_SALES_BY_CATEGORY_STREAM_SQL = HOURLY_SALES_BY_CATEGORY_SQL
ROUTE_SHOP_EVENTS_STREAM_SQL = ROUTE_SHOP_EVENTS_SQL
USER_ITEM_COUNTS_STREAM_SQL = USER_ITEM_COUNTS_SQL

UNIQUE_SHOP_EVENTS_STREAM_SQL = _DECODED_SQL + """
SELECT event_type, category, item_id, item_price, uid, "timestamp",
  strftime(make_timestamp("timestamp" * 1000), '%Y%m%d') AS date
FROM (SELECT DISTINCT value, event_type, category, item_id, item_price, uid, "timestamp" FROM decoded WHERE is_object)
"""

DOMAIN_VISITS_STREAM_SQL = _VALID_VISITS_SQL + """
SELECT domain, CAST(count(*) AS BIGINT) AS visits, CAST(count(DISTINCT uid) AS BIGINT) AS users
FROM valid GROUP BY domain
"""

RUNNING_DOMAIN_BAGS_STREAM_SQL = _VALID_VISITS_SQL + """
SELECT uid, coalesce(list(domain ORDER BY domain) FILTER (WHERE domain IS NOT NULL), []::VARCHAR[]) AS domains
FROM elements GROUP BY uid
"""
