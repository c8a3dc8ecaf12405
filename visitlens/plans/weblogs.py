"""Web-log jobs over the ``weblogs``, ``labelled_weblogs``, ``dated_weblogs`` and
``domain_cats`` tables: valid visits, rejects, bags and traffic summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitlens.operators import journeys
from visitlens.operators import weblogs as ops
from visitlens.session import fresh_path
from visitlens.sources import read_table, write_quarantine


def _logs(spark: SparkSession, data_dir: str, name: str = "weblogs") -> DataFrame:
    return read_table(spark, data_dir, name)


def valid_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid visits of the ``weblogs`` table."""
    return ops.flatten_visits(_logs(spark, data_dir))


def flatten_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per valid visit: uid, timestamp and domain."""
    return valid_visits(spark, data_dir)


def visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's visits in sessions that end after half an hour without a visit."""
    return journeys.visit_sessions(valid_visits(spark, data_dir))


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop purchases credited to the domain that their buyer visited last before them."""
    shop = read_table(spark, data_dir, "shop_visits")
    bought = shop.where("event_type = 'buy' AND uid IS NOT NULL AND timestamp IS NOT NULL")
    return journeys.purchase_attribution(valid_visits(spark, data_dir), bought)


def weblog_rejects(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Write rows without visits and unusable visits, with a reason, to quarantine."""
    path = quarantine or fresh_path(spark, "weblog_rejects")
    return write_quarantine(ops.weblog_rejects(_logs(spark, data_dir)), path)


def user_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits and distinct domains per user and UTC day."""
    return ops.user_daily_activity(valid_visits(spark, data_dir))


def weekday_hour_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits and users by weekday and hour."""
    return ops.weekday_hour_visits(valid_visits(spark, data_dir))


def uncategorised_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visited domains that have no category."""
    cats = read_table(spark, data_dir, "domain_cats")
    return ops.uncategorised_domains(valid_visits(spark, data_dir), cats)


def domain_category_traffic_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily visits and users per web category, uncategorised traffic included."""
    cats = read_table(spark, data_dir, "domain_cats")
    return ops.category_traffic_daily(valid_visits(spark, data_dir), cats)


def domain_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per labelled user: the sorted bag of visited domains."""
    return ops.domain_bags(_logs(spark, data_dir, "labelled_weblogs"), ["uid", "gender_age"])


def dated_domain_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and date: the sorted bag of visited domains."""
    return ops.domain_bags(_logs(spark, data_dir, "dated_weblogs"), ["uid", "date"])


# --- DuckDB statements of the same results -------------------------------------------

# Visit elements of a web-log table with the clean domain of each URL.
_ELEMENTS_SQL = r"""
WITH el AS (
  SELECT {keys}, v.url AS url, v."timestamp" AS ts,
    regexp_replace(regexp_extract(lower(v.url), '^https?://(?:[^/?#]*@)?([^/?#:@]*)', 1), '^www\.', '') AS d
  FROM (SELECT {keys}, unnest(visits) AS v FROM {table})),
elements AS (
  SELECT {keys}, url, ts, CASE WHEN regexp_matches(d, '^[a-z0-9.-]+$') THEN d END AS domain FROM el),
valid AS (SELECT uid, ts AS "timestamp", domain FROM elements
  WHERE uid IS NOT NULL AND ts IS NOT NULL AND domain IS NOT NULL)
"""

_VALID_VISITS_SQL = _ELEMENTS_SQL.format(keys="uid", table="weblogs")

FLATTEN_VISITS_SQL = _VALID_VISITS_SQL + "SELECT uid, \"timestamp\", domain FROM valid"

WEBLOG_REJECTS_SQL = (
    _VALID_VISITS_SQL
    + """
SELECT uid, NULL::VARCHAR AS url, NULL::BIGINT AS "timestamp", 'no_visits' AS reason
FROM weblogs WHERE visits IS NULL OR len(visits) = 0
UNION ALL
SELECT uid, url, ts AS "timestamp",
  CASE WHEN uid IS NULL THEN 'no_uid' WHEN ts IS NULL THEN 'no_timestamp' ELSE 'bad_url' END AS reason
FROM elements WHERE uid IS NULL OR ts IS NULL OR domain IS NULL
"""
)

USER_DAILY_ACTIVITY_SQL = (
    _VALID_VISITS_SQL
    + """
SELECT uid, strftime(make_timestamp("timestamp" * 1000), '%Y%m%d') AS day,
  CAST(count(*) AS BIGINT) AS visits, CAST(count(DISTINCT domain) AS BIGINT) AS domains
FROM valid GROUP BY ALL
"""
)

WEEKDAY_HOUR_VISITS_SQL = (
    _VALID_VISITS_SQL
    + """
SELECT CAST(isodow(make_timestamp("timestamp" * 1000)) AS INTEGER) AS weekday,
  CAST(hour(make_timestamp("timestamp" * 1000)) AS INTEGER) AS hour,
  CAST(count(*) AS BIGINT) AS visits, CAST(count(DISTINCT uid) AS BIGINT) AS users
FROM valid GROUP BY ALL
"""
)

UNCATEGORISED_DOMAINS_SQL = (
    _VALID_VISITS_SQL
    + """
SELECT domain, CAST(count(*) AS BIGINT) AS visits, CAST(count(DISTINCT uid) AS BIGINT) AS users
FROM valid WHERE domain NOT IN (SELECT domain FROM domain_cats) GROUP BY domain
"""
)

DOMAIN_CATEGORY_TRAFFIC_DAILY_SQL = (
    _VALID_VISITS_SQL
    + """
SELECT strftime(make_timestamp(v."timestamp" * 1000), '%Y%m%d') AS day, c.category,
  CAST(count(*) AS BIGINT) AS visits, CAST(count(DISTINCT v.uid) AS BIGINT) AS users
FROM valid v LEFT JOIN domain_cats c ON v.domain = c.domain GROUP BY ALL
"""
)

DOMAIN_BAGS_SQL = (
    _ELEMENTS_SQL.format(keys="uid, gender_age", table="labelled_weblogs")
    + """
SELECT uid, gender_age, list(domain ORDER BY domain) AS domains
FROM elements WHERE domain IS NOT NULL GROUP BY uid, gender_age
"""
)

DATED_DOMAIN_BAGS_SQL = (
    _ELEMENTS_SQL.format(keys="uid, date", table="dated_weblogs")
    + """
SELECT uid, date, list(domain ORDER BY domain) AS domains
FROM elements WHERE domain IS NOT NULL GROUP BY uid, date
"""
)


def label_domain_relevance(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The domains most characteristic of each gender-age label."""
    return ops.label_domain_relevance(_logs(spark, data_dir, "labelled_weblogs"), k)


def approx_distinct_visitors_per_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per domain."""
    return ops.approx_distinct_visitors(valid_visits(spark, data_dir))


def approx_top_domains(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The most visited domains and their visit counts, in one pass."""
    return ops.most_visited_domains(valid_visits(spark, data_dir), k)


LABEL_DOMAIN_RELEVANCE_SQL = (
    _ELEMENTS_SQL.format(keys="uid, gender_age", table="labelled_weblogs")
    + """,
c AS (SELECT gender_age, domain, count(*) AS a FROM elements
      WHERE gender_age IS NOT NULL AND domain IS NOT NULL GROUP BY ALL),
s AS (SELECT gender_age, domain,
        (a::DOUBLE * a::DOUBLE) / ((sum(a) OVER (PARTITION BY domain))::DOUBLE
          * (sum(a) OVER (PARTITION BY gender_age))::DOUBLE) AS relevance FROM c)
SELECT gender_age, CAST(rank AS INTEGER) AS rank, domain, relevance FROM (
  SELECT *, row_number() OVER (PARTITION BY gender_age ORDER BY relevance DESC, domain) AS rank FROM s)
WHERE rank <= 50
"""
)

APPROX_TOP_DOMAINS_SQL = _VALID_VISITS_SQL + """
SELECT domain, CAST(count(*) AS BIGINT) AS n FROM valid GROUP BY domain ORDER BY n DESC, domain LIMIT 100
"""

VISIT_SESSIONS_SQL = _VALID_VISITS_SQL + """
, marked AS (
  SELECT *, CASE WHEN "timestamp" - lag("timestamp") OVER w <= 1800000 THEN 0 ELSE 1 END AS begins
  FROM valid WINDOW w AS (PARTITION BY uid ORDER BY "timestamp")),
numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY uid ORDER BY "timestamp" RANGE UNBOUNDED PRECEDING) AS session FROM marked)
SELECT uid, min("timestamp") AS start_ts, max("timestamp") AS end_ts, CAST(count(*) AS BIGINT) AS visits,
  CAST(count(DISTINCT domain) AS BIGINT) AS domains, first(domain ORDER BY "timestamp", domain) AS entry_domain
FROM numbered GROUP BY uid, session
"""

PURCHASE_ATTRIBUTION_SQL = _VALID_VISITS_SQL + """
, moments AS (SELECT uid, "timestamp", min(domain) AS domain FROM valid GROUP BY ALL),
credited AS (
  SELECT b.uid, b.item_price, m.domain
  FROM (SELECT * FROM shop_visits WHERE event_type = 'buy' AND uid IS NOT NULL AND "timestamp" IS NOT NULL) b
  ASOF LEFT JOIN moments m ON b.uid = m.uid AND b."timestamp" >= m."timestamp")
SELECT domain, CAST(count(*) AS BIGINT) AS purchases, CAST(count(DISTINCT uid) AS BIGINT) AS buyers,
  CAST(sum(item_price) AS BIGINT) AS revenue
FROM credited GROUP BY domain
"""
