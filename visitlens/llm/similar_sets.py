"""Near-duplicate documents by a chosen-path join on word shingles.

Every document is the set of its five-word shingles. Documents with the same set form
one copy class, and only one of them takes part in the search. In each run a document
picks a few of its shingles by a hash that all documents share, so that similar sets
pick the same ones, and goes to the bucket of each. A large bucket is split again in
the same way; a small one is compared in full. Runs repeat until a pair at the
threshold is missed less often than the target recall allows.

A bucket that stays large after the last split holds sets that are nearly all alike. It is
compared block by block, so no task ever holds more than two blocks. A pair that meets in
several buckets counts in the first of them only. Tasks return one row for each document
and bucket, never one for each pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm.components import connected_components
from visitlens.llm.words import mix, shingle_hashes, slices, word_hashes
from visitlens.session import fresh_path

PICKS = 2.0  # shingles that a set picks on average at each split
LEVELS = 2  # splits; a bucket that is still large is compared block by block
STEP = np.uint64(0x9E3779B97F4A7C15)  # an odd number that spreads paths over all 64 bits
BLOCK = 1024  # sets in a bucket that is compared at once
PATHS = pa.list_(pa.struct([("above", pa.int64()), ("path", pa.int64())]))


def runs_needed(threshold: float, recall: float) -> int:
    """Runs after which a pair at ``threshold`` has met with probability ``recall``."""
    meets = 1.0
    for _ in range(LEVELS):
        meets = 1 - math.exp(-PICKS * threshold * meets)
    return math.ceil(math.log(1 - recall) / math.log(1 - meets))


def _picked(tokens: np.ndarray, above: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The buckets below some paths that a set goes to, one for each shingle it picks, and which path each is below."""
    order = mix(tokens.astype(np.uint64) + (above * STEP)[:, None])
    which, at = np.nonzero(order < np.uint64(min(PICKS / len(tokens), 0.999999) * 2.0**64))
    return which, mix(order[which, at] + ((above + np.uint64(1)) * STEP)[which]).view(np.int64)


def stored(rows: DataFrame) -> DataFrame:
    """The same rows, written to the shared folder as Parquet, which takes far less room than a checkpoint."""
    path = fresh_path(rows.sparkSession, "similar_sets")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _sets(width: int, runs: int):
    first = np.arange(runs, dtype=np.uint64) * np.uint64(1000) + np.uint64(1)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, at = word_hashes(batch.column("text"))
            ids, tokens, paths, deeper = [], [], [], []
            for a, b in zip(at, at[1:]):
                own = np.unique(shingle_hashes(words[a:b], width) >> np.uint64(32)).astype(np.uint32)
                ids.append(int(np.bitwise_xor.reduce(mix(own.astype(np.uint64), 7)).view(np.int64)) if len(own) else None)
                tokens.append(own.tobytes())
                paths.append(_picked(own, first)[1] if len(own) else first[:0].view(np.int64))
                which, below = _picked(own, paths[-1].view(np.uint64)) if len(paths[-1]) else (paths[-1], paths[-1])
                deeper.append([{"above": x, "path": y} for x, y in zip(paths[-1][which].tolist(), below.tolist())])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(ids, pa.int64()), pa.array(tokens, pa.binary()), pa.array(paths, pa.list_(pa.int64())), pa.array(deeper, PATHS)],
                ["doc_id", "text_key", "set_id", "tokens", "paths", "deeper"],
            )

    return read


def _shared(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many elements each set on the left shares with each one on the right."""
    both = [*left, *right]
    rows = np.repeat(np.arange(len(both)), [len(x) for x in both])
    _, columns, times = np.unique(np.concatenate([*both, np.empty(0, both[0].dtype)]), return_inverse=True, return_counts=True)
    often = times[columns] > 1
    rows, columns = rows[often], columns[often]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], np.cumsum(np.diff(columns[order], prepend=-1) > 0) - 1
    out = np.zeros((len(left), len(right)), np.float32)
    width = 4096  # columns at once
    for first in range(0, int(columns[-1]) + 1 if len(columns) else 0, width):
        a, b = np.searchsorted(columns, (first, first + width))
        part = np.zeros((len(both), width), np.float32)
        part[rows[a:b], columns[a:b] - first] = 1
        out += part[: len(left)] @ part[len(left) :].T
    return out


def _firsts(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` places, the first one that a chain of the links ``a``-``b`` joins it to."""
    first = np.arange(n)
    while (first[a] != first[b]).any():
        low = np.minimum(first[a], first[b])
        np.minimum.at(first, first[a], low)
        np.minimum.at(first, first[b], low)
        while (first[first] != first).any():
            first = first[first]
    return first


def _compare(threshold: float):
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        """Links of each set in one pair of blocks, and the smallest set that a chain of them leads to."""
        one, two = int(rows["block_a"].iloc[0]), int(rows["block_b"].iloc[0])
        rows = rows.drop_duplicates("set_id").sort_values("set_id")
        path, ids, copies = rows["path"].iloc[0], rows["set_id"].to_numpy(), rows["copies"].to_numpy()
        tokens = [np.frombuffer(x, np.uint32) for x in rows["tokens"]]
        earlier = [np.asarray(x, np.int64) for x in rows["leaves"]]
        earlier = [x[x < path] for x in earlier]
        a = np.flatnonzero(rows["block"] == one)
        b = np.flatnonzero(rows["block"] == two)
        if not len(a) or not len(b):
            return pd.DataFrame({"set_id": ids[:0], "links": copies[:0], "least": ids[:0]})
        pick = lambda x, at: [x[i] for i in at]
        same = _shared(pick(tokens, a), pick(tokens, b))
        size = np.array([len(x) for x in tokens], np.float32)
        near = same >= threshold * (size[a][:, None] + size[b][None, :] - same) - 1e-3
        near &= ids[a][:, None] != ids[b][None, :]
        near &= _shared(pick(earlier, a), pick(earlier, b)) == 0
        left, right = np.nonzero(near)
        least = ids[_firsts(a[left], b[right], len(ids))]
        found = []
        for at, to, hit in ((a, b, near), (b, a, near.T))[: 1 + (one != two)]:
            found.append(pd.DataFrame({"set_id": ids[at], "links": hit @ copies[to], "least": least[at]})[hit.any(axis=1)])
        return pd.concat(found)

    return links


def near_duplicates(docs: DataFrame, threshold: float = 0.8, width: int = 5, recall: float = 0.999) -> DataFrame:
    """Columns ``doc_id``, ``text_key``, ``class_id``, ``n_links`` and ``n_copies``, one row per row of ``docs``.

    ``class_id`` is the same for documents that a chain of links joins; it is the smallest
    ``doc_id`` among them. ``n_links`` counts the other documents whose shingles have a Jaccard
    similarity of ``threshold`` or more, exact copies included, and ``n_copies`` those with the
    same shingles. A text of fewer than ``width`` words is one shingle. A null or wordless text
    links to nothing and is its own class. A null ``doc_id`` keeps a null class unless it has
    links. ``text_key`` is ``xxhash64(text)``, which tells rows with the same ``doc_id`` apart. Other
    columns of ``docs`` are ignored.
    """
    kinds = "doc_id long, text_key long, set_id long, tokens binary, paths array<long>, deeper array<struct<above:long,path:long>>"
    sets = stored(docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text").mapInArrow(_sets(width, runs_needed(threshold, recall)), kinds))
    filled = sets.where("set_id is not null")
    classes = filled.groupBy("set_id").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_doc"))

    def shared_buckets(paths: DataFrame, split: bool) -> DataFrame:
        """Buckets of two sets or more. Of those with the same members one is enough if it is compared in full.

        Buckets that are ``split`` again all stay: each split may part a pair that another keeps.
        """
        sizes = paths.groupBy("path").agg(F.count("*").alias("members"), F.sum(F.xxhash64("set_id").cast("decimal(38,0)")).alias("who"))
        alone = F.when(F.lit(split) & (F.col("members") > BLOCK), F.col("path")).alias("alone")
        sizes = sizes.where("members > 1").groupBy("who", "members", alone).agg(F.min("path").alias("path"))
        return stored(paths.join(sizes, "path").select("path", "set_id", "members"))

    buckets = shared_buckets(filled.select("set_id", F.explode("paths").alias("path")).distinct(), split=True)
    large = buckets.where(F.col("members") > BLOCK).select(F.col("path").alias("above")).distinct()
    deeper = filled.select("set_id", F.explode("deeper").alias("x")).select("set_id", "x.above", "x.path")
    leaves = buckets.where(F.col("members") <= BLOCK).union(shared_buckets(deeper.join(large, "above").select("set_id", "path").distinct(), split=False))
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    placed = leaves.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("set_id", "path"), F.col("blocks")).cast("int"))
    spots = placed.groupBy("set_id").agg(F.collect_list(F.struct("path", "block", "blocks")).alias("spots"), F.sort_array(F.collect_set("path")).alias("leaves"))
    spots = spots.join(classes, "set_id")
    # One document stands for its copies, so their contents never meet in one task.
    first = (sets["set_id"] == spots["set_id"]) & sets["doc_id"].eqNullSafe(spots["first_doc"])
    one_each = sets.select("doc_id", "set_id", "tokens").join(spots, first).drop(sets["set_id"])
    dealt = one_each.withColumn("spot", F.explode("spots")).select("set_id", "tokens", "leaves", "copies", "spot.*")
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "path", F.least("block", "other").alias("block_a"), F.greatest("block", "other").alias("block_b"), "block", "set_id", "tokens", "leaves", "copies"
    )
    links = stored(dealt.groupBy("path", "block_a", "block_b").applyInPandas(_compare(threshold), "set_id long, links long, least long"))
    groups = connected_components(links.select(F.col("set_id").alias("a"), F.col("least").alias("b")))
    degrees = links.groupBy("set_id").agg(F.sum("links").alias("links"))
    marked = classes.join(degrees, "set_id", "left").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
    marked = marked.withColumn("component", F.coalesce("component", "set_id")).checkpoint()
    names = marked.groupBy("component").agg(F.min("first_doc").alias("class_id"))
    marked = marked.join(names, "component").select("set_id", "class_id", "copies", F.coalesce("links", F.lit(0)).alias("links"))
    return sets.select("doc_id", "text_key", "set_id").join(marked, "set_id", "left").select(
        "doc_id",
        "text_key",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        F.coalesce("copies", F.lit(1)).alias("n_copies"),
    )


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("text_key")
