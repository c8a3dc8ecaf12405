"""Erasing users from all stored tables that hold records of them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.operators import erasure as ops
from visitlens.plans.shop import _DECODED_SQL
from visitlens.session import fresh_path
from visitlens.sources import read_table

PERSONAL_TABLES = ("client_profiles", "weblogs", "labelled_weblogs", "dated_weblogs", "shop_visits", "shop_messages")


def erase_users(spark: SparkSession, data_dir: str, uids: DataFrame | None = None, output: str | None = None) -> DataFrame:
    """Write all tables with personal records anew, without those of ``uids``, and report what went.

    By default registered minors are erased. The new tables go to the folder ``output``, which other jobs can
    read in place of ``data_dir``; the old ones stay until their owner removes them. The report has a row per
    table (``source``) and erased user with ``records`` there.
    """
    out = output or fresh_path(spark, "erased")
    tables = {name: read_table(spark, data_dir, name) for name in PERSONAL_TABLES}
    chosen = ops.chosen_users(ops.minors(tables["client_profiles"]) if uids is None else uids)
    for name, table in tables.items():
        ops.without_users(table, chosen).write.parquet(f"{out}/{name}.parquet")
    counts = [ops.records_of(table, chosen).select(F.lit(name).alias("source"), "uid", "records") for name, table in tables.items()]
    return reduce(DataFrame.unionAll, counts)


# --- DuckDB statement of the same result ---------------------------------------------

ERASE_USERS_SQL = _DECODED_SQL + "SELECT source, uid, CAST(count(*) AS BIGINT) AS records FROM (" + " UNION ALL ".join(
    f"SELECT '{name}' AS source, uid FROM {'decoded' if name == 'shop_messages' else name}" for name in PERSONAL_TABLES
) + ") WHERE uid IN (SELECT uid FROM client_profiles WHERE age < 18) GROUP BY ALL"
