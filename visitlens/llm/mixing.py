"""Mixing sources to target weights with equal-token blocks.

The mix is a number of equal blocks of tokens. Sainte-Laguë apportionment gives the blocks
to sources by highest quotients, and then those of each source to its shards. A shard holds
its documents in an order that a seed sets; it gives its quota as one run of blocks, which
begins at a place that the seed sets and goes round as often as the quota asks for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlens.llm.quality import words_of

SHARDS = 1024  # most parts of a source; no task orders more than one of them at a time
SHARD_BLOCKS = 64  # blocks that a part holds at least, if its source has as many
BLOCKS = 1 << 22  # blocks in the whole mix, or one for each token if those are fewer
MOST_REPEATS = 3  # times that a document may be taken


def apportion(votes: DataFrame, group: str) -> DataFrame:
    """``votes`` with ``quota``: each group's ``seats`` by highest quotients of ``share``.

    The quotients of a share are share / 1, share / 3, share / 5 and so on. With n rows in a
    group and total V, rounding share * (seats - n / 2) / V gives each row no more than its
    quota and leaves n seats at most. A row can win its part of those and two more, so only
    that many quotients are ranked. Ties go to the smaller ``key``.
    """
    whole = Window.partitionBy(group)
    part = F.col("share") / F.sum("share").over(whole)
    sized = votes.where("share > 0").withColumns({"part": part, "n": F.count("*").over(whole)})
    sized = sized.withColumn("sure", F.floor(F.greatest(F.lit(0.0), F.col("part") * (F.col("seats") - F.col("n") / 2)) + 0.5))
    sized = sized.withColumn("sure", F.greatest(F.col("sure") - 1, F.lit(0))).withColumn("open", F.col("seats") - F.sum("sure").over(whole))
    more = sized.withColumn("seat", F.explode(F.sequence(F.col("sure") + 1, F.col("sure") + F.ceil(F.col("n") * F.col("part")) + 4)))
    rank = F.row_number().over(whole.orderBy(F.desc(F.col("share") / (2 * F.col("seat") - 1)), "key"))
    won = more.withColumn("rank", rank).where("rank <= open").groupBy(group, "key").agg(F.count("*").alias("won"))
    quotas = sized.select(group, "key", "sure").join(won, [group, "key"], "left")
    return votes.join(quotas, [group, "key"], "left").withColumn("quota", F.coalesce(F.col("sure") + F.coalesce("won", F.lit(0)), F.lit(0))).drop("sure", "won")


def source_targets(sources: DataFrame) -> DataFrame:
    """``sources`` with ``target``: words that each gives to a mix as large as all of them.

    Takes ``source_size`` and ``weight``. Shares follow the weights, but stop at
    ``MOST_REPEATS`` times the source's size; what is over goes to the others by weight. The
    sources that stop are those with the least room for their weight, so running sums in that
    order find them. One task orders the sources: they are those that carry a weight.
    """
    room = F.col("source_size") * MOST_REPEATS
    order = Window.partitionBy(F.lit(1)).orderBy(room / F.col("weight"), "key")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy(F.lit(1))
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum(room).over(before), F.lit(0))
    rate = left / F.sum("weight").over(after)
    rows = sources.withColumn("rate", rate).withColumn("free", F.col("rate") * F.col("weight") <= room)
    return rows.withColumn("final", F.max(F.when(F.col("free"), F.col("rate"))).over(whole)).withColumn(
        "target", F.when(F.col("free"), F.col("final") * F.col("weight")).otherwise(room).cast("double")
    ).drop("rate", "free", "final")


def mix(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), seed: int = 17) -> DataFrame:
    """``docs`` without its text, with ``size``, ``source_size``, ``target`` and ``taken``.

    Sources in code point order, null last, take ``weights`` in turn. ``size`` counts words, and
    ``taken`` the words of a document in the mix, repeats counted: at most ``MOST_REPEATS``
    times its size. A text that is null or has no words is never taken. The same rows and seed
    give the same mix. Columns of ``docs`` with these names are replaced, others are kept.
    """
    # The others travel as one value, so their names can't clash with those used here.
    others = [c for c in docs.columns if c not in ("doc_id", "source", "text", "size", "source_size", "target", "taken")]
    rest = F.struct(F.lit(0).alias("_"), *[docs["`" + c.replace("`", "``") + "`"] for c in others]).alias("rest")
    rows = docs.select("doc_id", "source", rest, F.size(words_of(F.col("text"))).cast("long").alias("size"))
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(SHARDS))).checkpoint()
    shards = rows.groupBy("source", "shard").agg(F.sum("size").alias("shard_size")).checkpoint()
    by_name = Window.partitionBy(F.lit(1)).orderBy(F.col("source").asc_nulls_last())
    sources = shards.groupBy("source").agg(F.sum("shard_size").alias("source_size")).withColumn("key", F.row_number().over(by_name))
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.col("key") - 1, F.lit(len(weights))) + 1).cast("int"))
    sources = source_targets(sources.withColumn("weight", turn)).withColumn("all", F.sum("source_size").over(Window.partitionBy(F.lit(1))))
    block = F.greatest(F.lit(1), F.floor(F.col("all") / BLOCKS))
    sources = sources.withColumns({"one": F.lit(1), "block": block, "seats": F.floor(F.col("all") / block), "share": F.col("target")})
    sources = apportion(sources, "one").select("source", F.col("key").alias("origin"), "source_size", "target", "block", F.col("quota").alias("seats")).checkpoint()
    shards_of = F.greatest(F.lit(1), F.least(F.lit(SHARDS), F.floor(F.col("source_size") / (F.col("block") * SHARD_BLOCKS)))).cast("long")
    sources = sources.withColumn("n_shards", shards_of)
    parts = shards.join(sources, shards["source"].eqNullSafe(sources["source"])).drop(shards["source"])
    parts = parts.groupBy(*sources.columns, F.pmod("shard", "n_shards").alias("key")).agg(F.sum("shard_size").alias("shard_size"))
    parts = apportion(parts.withColumn("share", F.col("shard_size").cast("double")), "origin")
    # What a full shard can't take goes to the others of its source.
    won, most = F.col("quota") * F.col("block"), F.col("shard_size") * MOST_REPEATS
    parts = parts.withColumns({"words": F.least(won, most), "room": most - F.least(won, most), "over": won - F.least(won, most)})
    whole = Window.partitionBy("origin")
    before = F.coalesce(F.sum("room").over(whole.orderBy("key").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    words = F.col("words") + F.greatest(F.lit(0), F.least(F.col("room"), F.sum("over").over(whole) - before))
    parts = parts.select(F.col("source").alias("of"), F.col("key").alias("part"), "n_shards", "source_size", "target", "shard_size", words.alias("words"))
    parts = parts.withColumn("of_shard", F.explode(F.sequence("part", F.lit(SHARDS - 1).cast("long"), "n_shards"))).drop("n_shards")
    held = rows.join(parts, rows["source"].eqNullSafe(parts["of"]) & (rows["shard"] == parts["of_shard"])).drop("of_shard")
    order = Window.partitionBy("of", "part").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size")
    end = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
    held = held.withColumn("end", end).withColumn("total", F.greatest("shard_size", F.lit(1)))
    # The run covers [first, first + words) on a circle of the shard's words.
    first = F.pmod(F.xxhash64("of", "part", F.lit(seed + 2)), F.col("total"))
    held = held.withColumns({"first": first, "begin": F.col("end") - F.col("size")})
    covered = lambda x: F.expr(f"least(greatest(({x}) - first, 0), words % total) + least(greatest(({x}) + total - first, 0), words % total)")
    taken = F.expr("words div total") * F.col("size") + covered("end") - covered("begin")
    return held.select("doc_id", "source", *[F.col("rest")[c].alias(c) for c in others], "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document a mix of all sources takes."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", "text")
    return mix(docs).select("doc_id", "size", "source_size", "target", "taken")
