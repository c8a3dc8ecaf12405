"""Click-log jobs: cleaning, rejects, the cohort and domain relevance reports.

Each job reads the named tables from a folder (``click_log``, ``autousers`` and
``domain_cats``) and returns its result as a DataFrame. Jobs with a file output write
it and return what they wrote, read back.

The ``*_SQL`` constants state the same results in DuckDB SQL over tables registered
under their names; the test suite compares both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitlens.operators import audience
from visitlens.operators import clicks as ops
from visitlens.session import fresh_path
from visitlens.sources import read_table, read_tsv, write_quarantine, write_tsv_report


def _raw_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "click_log").select("uid", "ts", "url")


def _cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.cohort_members(read_table(spark, data_dir, "autousers"))


def clean_click_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """(uid, domain) of every usable click."""
    return ops.clean_click_log(_raw_clicks(spark, data_dir))


def click_log_rejects(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Write the dropped click lines with their reason to a quarantine folder."""
    path = quarantine or fresh_path(spark, "click_log_rejects")
    return write_quarantine(ops.click_log_rejects(_raw_clicks(spark, data_dir)), path)


def cohort_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct numeric cohort ids."""
    return _cohort(spark, data_dir)


def domain_relevance_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relevance of every domain the cohort clicked, with its counts."""
    clicks = ops.clean_click_log(_raw_clicks(spark, data_dir))
    return ops.domain_relevance_scores(clicks, _cohort(spark, data_dir))


def top_relevant_domains(spark: SparkSession, data_dir: str, k: int = 200) -> DataFrame:
    """The ``k`` domains most characteristic of the cohort (no file output)."""
    return ops.top_relevant(domain_relevance_scores(spark, data_dir), "domain", k)


REPORT_SCHEMA = T.StructType(
    [T.StructField("domain", T.StringType()), T.StructField("relevance", T.DoubleType())]
)


def relevant_domains_report(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = 200
) -> DataFrame:
    """Write the top ``k`` domains as one headerless tab-separated file, in rank order."""
    path = output or fresh_path(spark, "relevant_domains_report")
    write_tsv_report(top_relevant_domains(spark, data_dir, k), path)
    return read_tsv(spark, path, REPORT_SCHEMA, escaped=True)


def click_domain_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean clicks and distinct users per domain."""
    return ops.click_domain_visits(clean_click_log(spark, data_dir))


def cohort_category_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relevance of web categories to the cohort."""
    clicks = clean_click_log(spark, data_dir)
    categories = read_table(spark, data_dir, "domain_cats")
    return ops.category_relevance_scores(clicks, _cohort(spark, data_dir), categories)


def lookalike_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users outside the cohort, scored by how characteristic of it the domains they click are."""
    return audience.lookalike_audience(clean_click_log(spark, data_dir), _cohort(spark, data_dir))


def cohort_relevance_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relevance of domains to the cohort in each ISO week."""
    return audience.relevance_by_week(audience.timed_clicks(_raw_clicks(spark, data_dir)), _cohort(spark, data_dir))


def click_rate_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most clicks of each user within a minute, to tell crawlers from people."""
    return audience.click_rate_peaks(audience.timed_clicks(_raw_clicks(spark, data_dir)))


# --- DuckDB statements of the same results -------------------------------------------

_CHECKED_CLICKS_SQL = r"""
WITH decoded AS (
  SELECT uid AS raw_uid, ts, url,
    CASE WHEN regexp_matches(trim(uid), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(uid) AS BIGINT) END AS uid_n,
    CASE WHEN url IS NULL THEN NULL
         WHEN regexp_matches(url, '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)') THEN NULL
         ELSE TRY(url_decode(replace(url, '+', ' '))) END AS dec
  FROM click_log),
hosted AS (
  SELECT *, regexp_extract(dec, '://(?:[^/?#]*@)?([^/?#:@]*)', 1) AS host FROM decoded),
checked AS (
  SELECT raw_uid, ts, url, uid_n,
    regexp_replace(host, '^www\.', '') AS domain,
    CASE WHEN uid_n IS NULL OR uid_n = 0 THEN 'bad_uid'
         WHEN url IS NULL THEN 'no_url'
         WHEN dec IS NULL THEN 'bad_escape'
         WHEN NOT starts_with(dec, 'http') THEN 'not_http'
         WHEN host = '' OR host IS NULL THEN 'no_host' END AS reason
  FROM hosted),
clean AS (SELECT uid_n AS uid, domain FROM checked WHERE reason IS NULL),
cohort AS (
  SELECT DISTINCT TRY_CAST(trim(uid) AS BIGINT) AS uid FROM autousers
  WHERE regexp_matches(trim(uid), '^[+-]?[0-9]+$') AND TRY_CAST(trim(uid) AS BIGINT) IS NOT NULL),
counts AS (
  SELECT c.domain,
    CAST(count(m.uid) AS BIGINT) AS cohort_visits, CAST(count(*) AS BIGINT) AS visits
  FROM clean c LEFT JOIN cohort m ON c.uid = m.uid GROUP BY c.domain),
scores AS (
  SELECT domain, cohort_visits, visits,
    (cohort_visits::DOUBLE * cohort_visits::DOUBLE)
      / (visits::DOUBLE * (SELECT sum(cohort_visits) FROM counts)::DOUBLE) AS relevance
  FROM counts WHERE cohort_visits > 0)
"""

CLEAN_CLICK_LOG_SQL = _CHECKED_CLICKS_SQL + "SELECT uid, domain FROM clean"

CLICK_LOG_REJECTS_SQL = (
    _CHECKED_CLICKS_SQL + "SELECT raw_uid AS uid, ts, url, reason FROM checked WHERE reason IS NOT NULL"
)

COHORT_MEMBERS_SQL = _CHECKED_CLICKS_SQL + "SELECT uid FROM cohort"

DOMAIN_RELEVANCE_SCORES_SQL = _CHECKED_CLICKS_SQL + "SELECT * FROM scores"

RELEVANT_DOMAINS_REPORT_SQL = (
    _CHECKED_CLICKS_SQL + "SELECT domain, relevance FROM scores ORDER BY relevance DESC, domain LIMIT 200"
)

CLICK_DOMAIN_VISITS_SQL = (
    _CHECKED_CLICKS_SQL
    + "SELECT domain, CAST(count(*) AS BIGINT) AS visits, CAST(count(DISTINCT uid) AS BIGINT) AS users "
    + "FROM clean GROUP BY domain"
)

COHORT_CATEGORY_RELEVANCE_SQL = (
    _CHECKED_CLICKS_SQL
    + r""",
cat_counts AS (
  SELECT d.category, CAST(count(m.uid) AS BIGINT) AS cohort_visits, CAST(count(*) AS BIGINT) AS visits
  FROM clean c JOIN domain_cats d ON lower(c.domain) = d.domain
  LEFT JOIN cohort m ON c.uid = m.uid GROUP BY d.category)
SELECT category, cohort_visits, visits,
  (cohort_visits::DOUBLE * cohort_visits::DOUBLE)
    / (visits::DOUBLE * (SELECT sum(cohort_visits) FROM cat_counts WHERE cohort_visits > 0)::DOUBLE) AS relevance
FROM cat_counts WHERE cohort_visits > 0
"""
)

LOOKALIKE_AUDIENCE_SQL = _CHECKED_CLICKS_SQL + """
SELECT c.uid, CAST(count(*) AS BIGINT) AS clicks, avg(coalesce(s.relevance, 0)) AS score
FROM clean c LEFT JOIN scores s ON c.domain = s.domain
WHERE c.uid NOT IN (SELECT uid FROM cohort) GROUP BY c.uid
"""

_TIMED_CLICKS_SQL = _CHECKED_CLICKS_SQL + r"""
, timed AS (
  SELECT uid_n AS uid, domain,
    TRY_CAST(regexp_extract(ts, '^[0-9]+') AS BIGINT) * 1000
      + CAST(rpad(substr(regexp_extract(ts, '\.([0-9]+)$', 1), 1, 3), 3, '0') AS BIGINT) AS ms
  FROM checked WHERE reason IS NULL AND regexp_matches(ts, '^[0-9]+(\.[0-9]+)?$')
    AND TRY_CAST(regexp_extract(ts, '^[0-9]+') AS BIGINT) <= 253402300799)
"""

COHORT_RELEVANCE_BY_WEEK_SQL = _TIMED_CLICKS_SQL + """
, weekly AS (
  SELECT strftime(make_timestamp(t.ms * 1000), '%G-W%V') AS week, t.domain,
    CAST(count(m.uid) AS BIGINT) AS cohort_visits, CAST(count(*) AS BIGINT) AS visits
  FROM timed t LEFT JOIN cohort m ON t.uid = m.uid GROUP BY ALL)
SELECT *, cohort_visits::DOUBLE * cohort_visits::DOUBLE
  / (visits::DOUBLE * (sum(cohort_visits) OVER (PARTITION BY week))::DOUBLE) AS relevance
FROM weekly WHERE cohort_visits > 0
"""

CLICK_RATE_PEAKS_SQL = _TIMED_CLICKS_SQL + """
, rates AS (
  SELECT uid, ms, count(*) OVER (PARTITION BY uid ORDER BY ms RANGE BETWEEN CURRENT ROW AND 59999 FOLLOWING) AS rate
  FROM timed)
SELECT uid, CAST(count(*) AS BIGINT) AS clicks, CAST(max(rate) AS BIGINT) AS peak,
  arg_max(ms, (rate, -ms)) AS peak_ts
FROM rates GROUP BY uid
"""
