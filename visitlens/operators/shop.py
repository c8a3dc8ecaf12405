"""Shop events: decoding, rejects, routing, sales measures and item rankings.

Events come from messages (see :mod:`visitlens.sources.messages`). Sales measures
per window are revenue (sum of ``buy`` prices), visitor events (events with a user
id) and purchases (``buy`` events), plus the average order value. The same window
code serves batch frames and streams.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import types as T
from pyspark.sql import functions as F

from visitlens.functions import (
    average_order_value,
    day_key,
    epoch_seconds,
    event_time,
    prefixed_name,
    sales_aggregates,
)
from visitlens.operators.common import broadcast_if_small, top_k_per_group
from visitlens.sources import decode_messages, schemas
from visitlens.sources.messages import parsed_objects, typed_field

ROUTES = ("view", "buy")
EVENT_FIELDS = [f.name for f in schemas.SHOP_EVENT.fields]


def decode_shop_messages(messages: DataFrame) -> DataFrame:
    """Typed event columns next to the topic position of each message."""
    return decode_messages(messages, schemas.SHOP_EVENT, ("kafka_partition", "kafka_offset"))


def message_rejects(messages: DataFrame) -> DataFrame:
    """Messages that are not a JSON object (``bad_json``) or lack a needed field
    (``missing_field``), with their position and raw value."""
    keep = ["kafka_partition", "kafka_offset", "value"]
    parsed = parsed_objects(messages, keep)
    missing = None
    for f in schemas.SHOP_EVENT.fields:
        c = typed_field(F.col("_obj"), f.name, f.dataType).isNull()
        missing = c if missing is None else (missing | c)
    reason = F.when(F.col("_obj").isNull(), F.lit("bad_json")).when(missing, F.lit("missing_field"))
    return parsed.select(*keep, reason.alias("reason")).where(F.col("reason").isNotNull())


def route_events(events: DataFrame, routes: Sequence[str] = ROUTES, tz: str = "UTC") -> DataFrame:
    """Events whose type is exactly one of ``routes``, with their day in ``tz``
    (UTC by default) as ``date``."""
    return events.where(F.col("event_type").isin(list(routes))).select(
        *EVENT_FIELDS, day_key("timestamp", tz).alias("date")
    )


def write_routes(
    routed: DataFrame,
    prefix: str,
    routes: Sequence[str] = ROUTES,
    dynamic_overwrite: bool = False,
) -> None:
    """Write each route as JSON lines under ``<prefix>/<route>/date_rep=<yyyyMMdd>``.

    Records keep their ``date``. By default a route's folder is replaced as a whole;
    with ``dynamic_overwrite`` only the dates present in this run are replaced. Each
    day's records meet in one task before the write, so a day gets few files; adaptive
    execution splits a large day.
    """
    staged = routed.withColumn("date_rep", F.col("date"))
    for route in routes:
        own = staged.where(F.col("event_type") == route).hint("rebalance", "date_rep")
        writer = own.write.mode("overwrite").partitionBy("date_rep")
        if dynamic_overwrite:
            writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.json(f"{prefix.rstrip('/')}/{route}")


def write_run(routed: DataFrame, root: str) -> str:
    """Write the routes of one run to a folder of their own, ``<root>/<run>``.

    The run is listed in the table ``<root>/runs`` once all its routes are written, so
    readers never meet half a run. Returns the run's name.
    """
    run = uuid.uuid4().hex
    write_routes(routed, f"{root.rstrip('/')}/{run}")
    listed = routed.sparkSession.createDataFrame([(run,)], "run string").coalesce(1)
    listed.write.mode("append").parquet(f"{root.rstrip('/')}/runs")
    return run


def complete_runs(spark: SparkSession, root: str) -> list[str]:
    """Names of the runs listed under ``root``."""
    return sorted(r["run"] for r in spark.read.parquet(f"{root.rstrip('/')}/runs").distinct().collect())


def read_runs(spark: SparkSession, root: str, runs: Sequence[str]) -> DataFrame:
    """The routed events of some runs, whatever their days."""
    return reduce(DataFrame.unionByName, [read_routes(spark, f"{root.rstrip('/')}/{run}") for run in runs])


def read_routes(spark: SparkSession, prefix: str, routes: Sequence[str] = ROUTES) -> DataFrame:
    """Read routed events back from their date-partitioned folders."""
    schema = T.StructType(schemas.ROUTED_EVENT.fields + [T.StructField("date_rep", T.StringType())])
    frames = []
    for route in routes:
        frame = spark.read.schema(schema).json(f"{prefix.rstrip('/')}/{route}")
        frames.append(frame.select(*[f.name for f in schemas.ROUTED_EVENT.fields]))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def timed(events: DataFrame) -> DataFrame:
    """Events with an event time; those without a timestamp are left out.

    Frames that already carry the event time (for instance with a watermark on it)
    are returned unchanged, so the watermark stays attached.
    """
    if "_event_ts" in events.columns:
        return events
    return events.where(F.col("timestamp").isNotNull()).withColumn("_event_ts", event_time("timestamp"))


def window_sales(
    events: DataFrame,
    size: str = "1 hour",
    slide: str | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Sales measures per event-time window (and optional extra groups).

    Windows are half-open and aligned to the epoch; with a ``slide`` shorter than
    ``size`` an event falls into every overlapping window. ``start_ts`` and
    ``end_ts`` are epoch seconds; windows without events have no row.
    """
    win = F.window("_event_ts", size, slide) if slide else F.window("_event_ts", size)
    grouped = timed(events).groupBy(win.alias("_w"), *by).agg(*sales_aggregates())
    return grouped.select(
        epoch_seconds(F.col("_w.start")).alias("start_ts"),
        epoch_seconds(F.col("_w.end")).alias("end_ts"),
        *by,
        "revenue",
        "visitors",
        "purchases",
        average_order_value(),
    )


def hourly_sales(events: DataFrame) -> DataFrame:
    """Sales measures per epoch-aligned hour."""
    return window_sales(events, "1 hour")


def sliding_sales(events: DataFrame, size_minutes: int = 60, slide_minutes: int = 15) -> DataFrame:
    """Sales measures over overlapping windows of ``size`` every ``slide`` minutes."""
    if size_minutes % slide_minutes:
        raise ValueError("the window size must be a multiple of the slide")
    return window_sales(events, f"{size_minutes} minutes", f"{slide_minutes} minutes")


def daily_sales(events: DataFrame) -> DataFrame:
    """Sales measures per UTC day ``yyyyMMdd``."""
    return (
        events.where(F.col("timestamp").isNotNull())
        .groupBy(day_key("timestamp").alias("day"))
        .agg(*sales_aggregates())
        .select("day", "revenue", "visitors", "purchases", average_order_value())
    )


def with_shop_category(events: DataFrame) -> DataFrame:
    """Add ``shop_category``: ``shop_`` + normalised category, null without one."""
    return events.withColumn("shop_category", prefixed_name("shop_", "category"))


def hourly_sales_by_category(events: DataFrame) -> DataFrame:
    """Hourly sales measures per normalised shop category (null category kept)."""
    return window_sales(with_shop_category(events), "1 hour", by=["shop_category"]).drop("end_ts")


def item_conversion(events: DataFrame) -> DataFrame:
    """Per item: views, buys and buys per view."""
    rows = events.where(F.col("event_type").isin(list(ROUTES)) & F.col("item_id").isNotNull())
    counts = rows.groupBy("item_id").agg(
        F.count_if(F.col("event_type") == "view").alias("views"),
        F.count_if(F.col("event_type") == "buy").alias("buys"),
    )
    return counts.withColumn(
        "buy_rate", F.try_divide(F.col("buys").cast("double"), F.col("views"))
    )


def top_items_per_category(events: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most bought items of each shop category, ties by item id."""
    buys = with_shop_category(
        events.where(
            (F.col("event_type") == "buy") & F.col("category").isNotNull() & F.col("item_id").isNotNull()
        )
    )
    counts = buys.groupBy("shop_category", "item_id").agg(F.count("*").alias("buys"))
    ranked = top_k_per_group(
        counts,
        ["shop_category"],
        [F.col("buys").desc(), F.col("item_id").asc()],
        k,
        spread_cols=["item_id"],
    )
    return ranked.select("shop_category", F.col("rank").cast("int").alias("rank"), "item_id", "buys")


def sales_messages(hourly: DataFrame) -> DataFrame:
    """Hourly rows as JSON text; null fields are left out of each object."""
    cols = ["start_ts", "end_ts", "revenue", "visitors", "purchases", "aov"]
    return hourly.select(F.to_json(F.struct(*cols)).alias("value"))


def late_events(
    decoded: DataFrame,
    delay_ms: int = 3_600_000,
    window_ms: int = 3_600_000,
    trigger_ms: int = 5_000,
) -> DataFrame:
    """Events a live hourly stream drops as behind its watermark.

    The live job reads the topic in micro-batches of ``trigger_ms`` of arrival time.
    The watermark of a batch is the largest event time of all earlier batches minus
    ``delay_ms``; an event is dropped when its window ended at or before it.

    The running maximum is computed without a global sort: batch maxima are ranked
    within each arrival day (days run in parallel), and only the per-day maxima, one
    row per day, are ordered as a whole. A batch's watermark combines the maximum of
    all earlier days with the running maximum of earlier batches on its own day. The
    watermarks (one row per batch, bounded by the time span) are checkpointed and
    broadcast to the events after a size check, so the events are not shuffled.
    """
    ev = decoded.where(F.col("timestamp").isNotNull()).withColumn(
        "_batch", F.floor(F.unix_millis("kafka_ts") / trigger_ms)
    )
    per_batch = ev.groupBy("_batch").agg(F.max("timestamp").alias("_batch_max")).withColumn(
        "_day", F.floor(F.col("_batch") * trigger_ms / 86_400_000)
    )
    within_day = Window.partitionBy("_day").orderBy("_batch").rowsBetween(Window.unboundedPreceding, -1)
    batches = per_batch.withColumn("_day_before", F.max("_batch_max").over(within_day))
    per_day = per_batch.groupBy("_day").agg(F.max("_batch_max").alias("_day_max"))
    earlier_days = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = per_day.select("_day", F.max("_day_max").over(earlier_days).alias("_days_before"))
    marks = (
        batches.join(broadcast_if_small(days), "_day")
        .select("_batch", (F.greatest("_day_before", "_days_before") - delay_ms).alias("watermark_ms"))
        .where(F.col("watermark_ms").isNotNull())
        .checkpoint(eager=True)
    )
    window_start = F.floor(F.col("timestamp") / window_ms) * window_ms
    window_end = window_start + window_ms
    joined = ev.join(broadcast_if_small(marks), "_batch", "inner")
    return joined.where(window_end <= F.col("watermark_ms")).select(
        "kafka_partition",
        "kafka_offset",
        *EVENT_FIELDS,
        (window_start / 1000).cast("bigint").alias("start_ts"),
        F.col("watermark_ms").cast("bigint").alias("watermark_ms"),
    )


def approx_distinct_buyers_per_hour(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying users per hour (HyperLogLog++)."""
    buys = events.where(
        (F.col("event_type") == "buy") & F.col("uid").isNotNull() & F.col("timestamp").isNotNull()
    )
    start = (F.floor(F.col("timestamp") / 3_600_000) * 3600).cast("bigint")
    return buys.groupBy(start.alias("start_ts")).agg(
        F.approx_count_distinct("uid", rsd).alias("buyers")
    )


def approx_price_quantiles(
    events: DataFrame, accuracy: int = 10_000, quantiles: Sequence[float] = (0.5, 0.9, 0.99)
) -> DataFrame:
    """Approximate percentiles of bought prices per shop category.

    Each value is an observed price whose rank is within ``1/accuracy`` of the target.
    """
    buys = with_shop_category(
        events.where(
            (F.col("event_type") == "buy") & F.col("item_price").isNotNull() & F.col("category").isNotNull()
        )
    )
    q = buys.groupBy("shop_category").agg(
        F.percentile_approx("item_price", list(quantiles), accuracy).alias("_q")
    )
    names = ["p" + str(round(x * 100)) for x in quantiles]
    return q.select("shop_category", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def sales_metrics(
    events: DataFrame, size: str = "1 hour", slide: str | None = None, watermark: str | None = None
) -> DataFrame:
    """Sales measures per event-time window, for a batch frame or a stream.

    With ``watermark`` (on a stream) windows that ended at or before the largest event
    time seen minus the watermark are closed and later events for them are dropped.
    """
    timed_events = timed(events)
    if watermark:
        timed_events = timed_events.withWatermark("_event_ts", watermark)
    return window_sales(timed_events, size, slide)
