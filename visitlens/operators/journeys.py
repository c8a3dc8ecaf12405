"""Visits in time order: sessions and the visit that a purchase is credited to.

One user may hold a large part of all visits, so nothing here sorts a user's visits in one
task. Tasks get blocks of time of a user and sum visits up before they put them in order; only
what passes from one block to the next is shuffled again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from visitlens.functions.clock import MS_PER_HOUR

SESSION_GAP_MS = 1_800_000
BLOCK_STRETCHES = 12  # a quarter of a day for pauses of half an hour


def _session(first: str, last: str, domain: str, in_order: WindowSpec, gap_ms: int) -> Column:
    """``start_ts`` and ``entry_domain`` of the session that each row belongs to; a row spans the time from ``first`` to ``last``."""
    before = F.max(last).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = before.isNull() | (F.col(first) - before > gap_ms)
    entry = F.struct(F.col(first).alias("start_ts"), F.col(domain).alias("entry_domain"))
    return F.last(F.when(begins, entry), ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0))


def visit_sessions(visits: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions of ``(uid, timestamp, domain)`` visits: a longer pause than ``gap_ms`` ends one.

    Visits within one stretch of ``gap_ms`` always belong together. A task gets all visits of a
    user in a block of some stretches and finds the sessions among them. Only a session that
    reaches the first or last stretch of its block can go on in the next one, so only these are
    shuffled again and joined. ``entry_domain`` is the domain of the first visit, the least one
    if several share its time.
    """
    stretch = lambda time: F.floor(F.col(time) / gap_ms)
    # Sums take several times the memory of the shuffled visits, so small partitions aren't merged by their shuffled size.
    tasks = int(visits.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sums = (
        visits.withColumn("_stretch", stretch("timestamp"))
        .where("uid IS NOT NULL AND _stretch IS NOT NULL")
        .withColumn("_block", F.floor(F.col("_stretch") / BLOCK_STRETCHES))
        .repartition(tasks, "uid", "_block")
        .groupBy("uid", "_block", "_stretch", "domain")
        .agg(F.count("*").alias("visits"), F.min("timestamp").alias("_first"), F.max("timestamp").alias("end_ts"))
    )
    block = Window.partitionBy("uid", "_block")
    placed = sums.withColumn("_session", _session("_first", "end_ts", "domain", block.orderBy("_first", "domain"), gap_ms)).select("*", "_session.*")
    goes_on = F.max(F.when(F.pmod("_stretch", F.lit(BLOCK_STRETCHES)) == BLOCK_STRETCHES - 1, F.col("start_ts"))).over(block)
    is_open = (F.pmod(stretch("start_ts"), F.lit(BLOCK_STRETCHES)) == 0) | F.col("start_ts").eqNullSafe(goes_on)
    session = ["uid", "start_ts", "entry_domain"]
    totals = [F.max("end_ts").alias("end_ts"), F.sum("visits").alias("visits")]
    # A row for each complete session, and one for each domain of the others. Read for both below.
    parts = (
        placed.withColumn("_open", is_open)
        .groupBy("_block", *session, "_open", "domain").agg(*totals)
        .groupBy("_block", *session, "_open", F.when(F.col("_open"), F.col("domain")).alias("domain")).agg(*totals, F.count("*").alias("domains"))
        .checkpoint(eager=True)
    )
    edges = parts.where("_open")
    in_order = Window.partitionBy("uid").orderBy("start_ts")
    joined = edges.groupBy(*session).agg(F.max("end_ts").alias("end_ts")).select(
        "uid", "start_ts", _session("start_ts", "end_ts", "entry_domain", in_order, gap_ms).alias("_session")
    )
    across = (
        edges.drop("entry_domain").join(joined, ["uid", "start_ts"]).select("uid", "_session.*", "domain", "end_ts", "visits")
        .groupBy(*session, "domain").agg(*totals)
        .groupBy(*session).agg(*totals, F.count("*").alias("domains"))
    )
    columns = ["uid", "start_ts", "end_ts", "visits", "domains", "entry_domain"]
    return parts.where("NOT _open").select(columns).unionByName(across.select(columns))


def purchase_attribution(visits: DataFrame, purchases: DataFrame, block_ms: int = MS_PER_HOUR) -> DataFrame:
    """Purchases, buyers and revenue per domain that the buyer visited last before the purchase.

    ``purchases`` holds ``uid``, ``timestamp`` and ``item_price``. A visit at the very time of
    the purchase counts as before it; if several visits share the latest time, the least domain
    gets the credit. Purchases without an earlier visit are credited to a null domain.

    Visits and purchases are summed up per user and millisecond. Within each block of time the
    last visit is carried forward to the purchases, and what a block ends with is carried to
    later blocks. So a task sorts at most one block of a user, or one row for each domain and
    block of a user.
    """
    moments = (
        visits.select("uid", "timestamp", "domain", F.lit(0).alias("_n"), F.lit(None).cast("bigint").alias("_price"))
        .unionByName(purchases.select("uid", "timestamp", F.lit(None).cast("string").alias("domain"), F.lit(1).alias("_n"), F.col("item_price").alias("_price")))
        .groupBy("uid", "timestamp")
        .agg(F.min("domain").alias("domain"), F.sum("_n").alias("_n"), F.sum("_price").alias("_price"))
        .withColumn("_block", F.floor(F.col("timestamp") / block_ms))
    )
    in_block = Window.partitionBy("uid", "_block").orderBy("timestamp")
    carried = moments.select(
        "uid", "_block", "timestamp", "_n", "_price",
        F.last("domain", ignorenulls=True).over(in_block).alias("domain"),
        F.lead("timestamp").over(in_block).isNull().alias("_ends"),
    ).where((F.col("_n") > 0) | F.col("_ends"))
    per_block = carried.groupBy("uid", "_block", "domain").agg(
        F.max("timestamp").alias("_last"), F.sum("_n").alias("_n"), F.sum("_price").alias("_price")
    )
    # In a block, purchases before its first visit come first, so the last domain known by then is that of an earlier block.
    across = Window.partitionBy("uid").orderBy("_last")
    credited = per_block.withColumn("domain", F.last("domain", ignorenulls=True).over(across)).where(F.col("_n") > 0)
    per_buyer = credited.groupBy("uid", "domain").agg(F.sum("_n").alias("_n"), F.sum("_price").alias("_price"))
    return per_buyer.groupBy("domain").agg(
        F.sum("_n").alias("purchases"), F.count("*").alias("buyers"), F.sum("_price").alias("revenue")
    )
