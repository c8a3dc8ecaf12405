"""Shop-event jobs over the ``shop_messages`` topic table: decoding, quarantine,
routing and sales reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from visitlens.operators import baskets
from visitlens.operators import shop as ops
from visitlens.session import fresh_path
from visitlens.sources import decode_messages, from_position, read_table, schemas, write_quarantine


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_messages")


def shop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded events of every message."""
    return ops.decode_shop_messages(_messages(spark, data_dir))


def decode_shop_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed event columns with their topic position."""
    return shop_events(spark, data_dir)


def shop_message_rejects(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Write undecodable or incomplete messages with their position to quarantine."""
    path = quarantine or fresh_path(spark, "shop_message_rejects")
    return write_quarantine(ops.message_rejects(_messages(spark, data_dir)), path)


def route_shop_events(
    spark: SparkSession,
    data_dir: str,
    start: str | Mapping[int, int] = "earliest",
    prefix: str | None = None,
    dynamic_overwrite: bool = False,
) -> DataFrame:
    """Route views and buys from a start position into date-partitioned JSON folders.

    Returns the routed records read back from ``<prefix>/view`` and ``<prefix>/buy``.
    """
    out = prefix or fresh_path(spark, "routed_events")
    messages = from_position(_messages(spark, data_dir), start)
    ops.write_routes(
        ops.route_events(ops.decode_shop_messages(messages)), out, dynamic_overwrite=dynamic_overwrite
    )
    return ops.read_routes(spark, out)


def hourly_sales_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly revenue, visitor events, purchases and average order value."""
    return ops.hourly_sales(shop_events(spark, data_dir))


def daily_sales_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue, visitor events, purchases and average order value."""
    return ops.daily_sales(shop_events(spark, data_dir))


def hourly_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly sales measures per normalised category."""
    return ops.hourly_sales_by_category(shop_events(spark, data_dir))


def sales_metrics_sliding(
    spark: SparkSession, data_dir: str, size_minutes: int = 60, slide_minutes: int = 15
) -> DataFrame:
    """Sales measures over overlapping windows."""
    return ops.sliding_sales(shop_events(spark, data_dir), size_minutes, slide_minutes)


def item_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, buys and buy rate per item."""
    return ops.item_conversion(shop_events(spark, data_dir))


def top_items_per_category(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The most bought items of each category."""
    return ops.top_items_per_category(shop_events(spark, data_dir), k)


def sales_metric_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly sales rows as JSON messages."""
    return ops.sales_messages(hourly_sales_metrics(spark, data_dir))


def late_shop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events a live hourly stream with a one-hour watermark would drop."""
    messages = _messages(spark, data_dir)
    decoded = decode_messages(
        messages, schemas.SHOP_EVENT, ("kafka_partition", "kafka_offset", "kafka_ts")
    )
    return ops.late_events(decoded)


def approx_distinct_buyers_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buyers per hour."""
    return ops.approx_distinct_buyers_per_hour(shop_events(spark, data_dir))


def approx_price_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of bought prices per category."""
    return ops.approx_price_quantiles(shop_events(spark, data_dir))


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of items with common buyers, and their lift."""
    bought = shop_events(spark, data_dir).where("event_type = 'buy' AND uid IS NOT NULL AND item_id IS NOT NULL")
    return baskets.items_bought_together(bought)


# --- DuckDB statements of the same results -------------------------------------------

_DECODED_SQL = r"""
WITH j AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, value,
    CASE WHEN json_valid(value) THEN
      CASE WHEN json_type(value) = 'OBJECT' THEN value::JSON END END AS obj
  FROM shop_messages),
decoded AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, value, obj IS NOT NULL AS is_object,
    CASE WHEN json_type(obj, '$.event_type') = 'VARCHAR' THEN json_extract_string(obj, '$.event_type') END AS event_type,
    CASE WHEN json_type(obj, '$.category') = 'VARCHAR' THEN json_extract_string(obj, '$.category') END AS category,
    CASE WHEN json_type(obj, '$.item_id') = 'VARCHAR' THEN json_extract_string(obj, '$.item_id') END AS item_id,
    CASE WHEN json_type(obj, '$.item_price') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(obj, '$.item_price')::VARCHAR AS BIGINT) END AS item_price,
    CASE WHEN json_type(obj, '$.uid') = 'VARCHAR' THEN json_extract_string(obj, '$.uid') END AS uid,
    CASE WHEN json_type(obj, '$.timestamp') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(obj, '$.timestamp')::VARCHAR AS BIGINT) END AS "timestamp"
  FROM j),
sales_events AS (
  SELECT *, ("timestamp" // 3600000) * 3600 AS start_ts,
    lower(regexp_replace(category, '[\s-]+', '_', 'g')) AS norm_category
  FROM decoded WHERE "timestamp" IS NOT NULL)
"""

_MEASURES_SQL = """
  CAST(sum(CASE WHEN event_type = 'buy' THEN item_price END) AS BIGINT) AS revenue,
  CAST(count(uid) AS BIGINT) AS visitors,
  CAST(count(*) FILTER (WHERE event_type = 'buy') AS BIGINT) AS purchases
"""

DECODE_SHOP_MESSAGES_SQL = _DECODED_SQL + """
SELECT kafka_partition, kafka_offset, event_type, category, item_id, item_price, uid, "timestamp" FROM decoded
"""

SHOP_MESSAGE_REJECTS_SQL = _DECODED_SQL + """
SELECT kafka_partition, kafka_offset, value,
  CASE WHEN NOT is_object THEN 'bad_json' ELSE 'missing_field' END AS reason
FROM decoded
WHERE NOT is_object OR event_type IS NULL OR category IS NULL OR item_id IS NULL
   OR item_price IS NULL OR uid IS NULL OR "timestamp" IS NULL
"""

ROUTE_SHOP_EVENTS_SQL = _DECODED_SQL + """
SELECT event_type, category, item_id, item_price, uid, "timestamp",
  strftime(make_timestamp("timestamp" * 1000), '%Y%m%d') AS date
FROM decoded WHERE event_type IN ('view', 'buy')
"""

HOURLY_SALES_METRICS_SQL = _DECODED_SQL + f"""
SELECT start_ts, start_ts + 3600 AS end_ts, * EXCLUDE (start_ts),
  CASE WHEN purchases > 0 THEN revenue::DOUBLE / purchases END AS aov
FROM (SELECT start_ts, {_MEASURES_SQL} FROM sales_events GROUP BY start_ts)
"""

DAILY_SALES_METRICS_SQL = _DECODED_SQL + f"""
SELECT day, revenue, visitors, purchases,
  CASE WHEN purchases > 0 THEN revenue::DOUBLE / purchases END AS aov
FROM (SELECT strftime(make_timestamp("timestamp" * 1000), '%Y%m%d') AS day, {_MEASURES_SQL}
      FROM sales_events GROUP BY day)
"""

HOURLY_SALES_BY_CATEGORY_SQL = _DECODED_SQL + f"""
SELECT start_ts, shop_category, revenue, visitors, purchases,
  CASE WHEN purchases > 0 THEN revenue::DOUBLE / purchases END AS aov
FROM (SELECT start_ts, 'shop_' || norm_category AS shop_category, {_MEASURES_SQL}
      FROM sales_events GROUP BY ALL)
"""

SALES_METRICS_SLIDING_SQL = _DECODED_SQL + f"""
, windowed AS (
  SELECT *, ("timestamp" // 900000) * 900 - k * 900 AS w_start
  FROM sales_events, range(0, 4) r(k))
SELECT w_start AS start_ts, w_start + 3600 AS end_ts, revenue, visitors, purchases,
  CASE WHEN purchases > 0 THEN revenue::DOUBLE / purchases END AS aov
FROM (SELECT w_start, {_MEASURES_SQL} FROM windowed GROUP BY w_start)
"""

ITEM_CONVERSION_SQL = _DECODED_SQL + """
SELECT item_id, views, buys, CASE WHEN views > 0 THEN buys::DOUBLE / views END AS buy_rate
FROM (SELECT item_id,
        CAST(count(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS views,
        CAST(count(*) FILTER (WHERE event_type = 'buy') AS BIGINT) AS buys
      FROM decoded WHERE event_type IN ('view', 'buy') AND item_id IS NOT NULL GROUP BY item_id)
"""

TOP_ITEMS_PER_CATEGORY_SQL = _DECODED_SQL + r"""
SELECT shop_category, CAST(rank AS INTEGER) AS rank, item_id, buys FROM (
  SELECT shop_category, item_id, buys,
    row_number() OVER (PARTITION BY shop_category ORDER BY buys DESC, item_id) AS rank
  FROM (SELECT 'shop_' || lower(regexp_replace(category, '[\s-]+', '_', 'g')) AS shop_category,
          item_id, CAST(count(*) AS BIGINT) AS buys
        FROM decoded WHERE event_type = 'buy' AND category IS NOT NULL AND item_id IS NOT NULL
        GROUP BY ALL))
WHERE rank <= 5
"""

ITEMS_BOUGHT_TOGETHER_SQL = _DECODED_SQL + """
, bought AS (SELECT DISTINCT uid, item_id FROM decoded
  WHERE event_type = 'buy' AND uid IS NOT NULL AND item_id IS NOT NULL),
buyers AS (SELECT item_id, count(*) AS n FROM bought GROUP BY item_id),
pairs AS (SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS n
  FROM bought a JOIN bought b ON a.uid = b.uid AND a.item_id < b.item_id GROUP BY ALL)
SELECT item_a, item_b, CAST(x.n AS BIGINT) AS buyers_a, CAST(y.n AS BIGINT) AS buyers_b,
  CAST(p.n AS BIGINT) AS buyers_both,
  p.n::DOUBLE * (SELECT count(DISTINCT uid) FROM bought) / (x.n::DOUBLE * y.n) AS lift
FROM pairs p JOIN buyers x ON item_a = x.item_id JOIN buyers y ON item_b = y.item_id
"""
