"""Items that the same users buy, counted over a sparse user x item matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.operators.common import broadcast_if_small

# Items of one user that are paired in one task at most, about.
BLOCK_ITEMS = 500


def items_bought_together(purchases: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Pairs of items with common buyers, and how much more often they meet than by chance.

    ``purchases`` holds ``uid`` and ``item_id``; repeated purchases count once. ``lift`` is
    ``buyers_both * U / (buyers_a * buyers_b)`` with ``U`` buyers in all.

    The items of a user with more than ``block_items`` of them are dealt into blocks by a hash,
    and each pair of blocks is paired apart, so no task pairs all items of a heavy user.
    """
    bought = purchases.select("uid", "item_id").distinct().checkpoint(eager=True)
    sizes = bought.groupBy("uid").agg(F.count("*").alias("_items"))
    heavy = sizes.where(F.col("_items") > block_items).select("uid", F.ceil(F.col("_items") / block_items).cast("int").alias("_blocks"))
    dealt = bought.join(broadcast_if_small(heavy), "uid", "left").withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
    dealt = dealt.withColumn("_block", F.pmod(F.xxhash64("item_id"), "_blocks").cast("int"))
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    groups = dealt.groupBy("uid", F.least("_block", "_other").alias("_one"), F.greatest("_block", "_other").alias("_two")).agg(
        F.sort_array(F.collect_list(F.struct("item_id", "_block"))).alias("_items")
    )
    firsts = groups.select("_one", "_two", "_items", F.posexplode("_items").alias("_at", "_a"))
    later = F.slice("_items", F.col("_at") + 2, F.size("_items"))
    pairs = firsts.select("_one", "_two", "_a", F.explode(later).alias("_b"))
    # Two items of one block also meet where that block is paired with others; they count in their own only.
    apart = (F.col("_one") == F.col("_two")) | (F.col("_a._block") != F.col("_b._block"))
    both = pairs.where(apart).groupBy(F.col("_a.item_id").alias("item_a"), F.col("_b.item_id").alias("item_b")).agg(F.count("*").alias("buyers_both"))
    buyers = bought.groupBy("item_id").agg(F.count("*").alias("_buyers")).checkpoint(eager=True)
    small = broadcast_if_small(buyers)
    users = sizes.select(F.count("*")).scalar()
    return (
        both.join(small.select(F.col("item_id").alias("item_a"), F.col("_buyers").alias("buyers_a")), "item_a")
        .join(small.select(F.col("item_id").alias("item_b"), F.col("_buyers").alias("buyers_b")), "item_b")
        .select(
            "item_a", "item_b", "buyers_a", "buyers_b", "buyers_both",
            (F.col("buyers_both").cast("double") * users / (F.col("buyers_a").cast("double") * F.col("buyers_b"))).alias("lift"),
        )
    )
