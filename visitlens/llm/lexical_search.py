"""Ranked search for many items at once over a tree of document vectors.

A document is cut down to the terms that some item holds, most frequent terms first. Such vectors share their
first terms, so they form a tree in which documents with the same beginning lie under one node. Every node knows
the most often each term occurs in a document below it and the shortest document below it. From these follows a
bound on the score of all documents below the node, and each item searches the tree depth first, best bound
first, leaving out every node that can't beat the documents found so far.

A task builds one tree after another from the documents it reads and carries each item's best documents on from
tree to tree. So it returns at most a set number of rows for each item, however many documents there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitlens.llm.words import ALPHANUMERIC, slices, word_hashes
from visitlens.operators.common import top_k_per_group
from visitlens.session import fresh_path

BEST = 20
LEAF = 256  # documents below a node that isn't split further
TREE_TERMS = 4_000_000  # terms of the documents in one tree, about
BLOCK_WORDS = 200_000  # item words that are searched for in one pass over the documents, about
NO_ID = np.iinfo(np.int64).max  # stands for a null in a tree
VECTORS = "doc_id long, size long, terms array<int>, times array<int>"


def _item_blocks(items: DataFrame) -> Iterator[pd.DataFrame]:
    """Different items in blocks of about ``BLOCK_WORDS`` words, so the driver and the tasks hold one block at a time."""
    held, words = [], 0
    for row in items.select("item_id", "text").distinct().toLocalIterator():
        held.append(row)
        words += len((row["text"] or "").split())
        if words >= BLOCK_WORDS:
            yield pd.DataFrame(held, columns=["item_id", "text"])
            held, words = [], 0
    if held:
        yield pd.DataFrame(held, columns=["item_id", "text"])


def _vectors(wanted: Broadcast):
    """Each document's number of terms, and how often it holds each wanted one."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, at = word_hashes(batch.column("text"), ALPHANUMERIC)
            place = np.minimum(np.searchsorted(wanted.value, words), len(wanted.value) - 1)
            hit = wanted.value[place] == words
            owner = np.repeat(np.arange(len(at) - 1), np.diff(at))[hit]
            pairs, times = np.unique(owner * len(wanted.value) + place[hit], return_counts=True)
            ends = np.searchsorted(pairs, np.arange(len(at)) * len(wanted.value)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x.astype(np.int32))) for x in (pairs % len(wanted.value), times)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(at).astype(np.int64)), *lists], ["doc_id", "size", "terms", "times"])

    return read


def _strength(times: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What a term adds to a document's score for each unit of its weight. Rises with its times, falls with m."""
    return 1_000_000_000 * times // (1000 * times + 12 * m)


class Tree:
    """Documents in a tree of their terms, numbered from the most frequent one on, with what bounds their scores.

    ``terms`` and ``times`` are the vectors one after another, document ``i`` from ``bounds[i]`` on, terms rising.
    """

    def __init__(self, ids: np.ndarray, m: np.ndarray, bounds: np.ndarray, terms: np.ndarray, times: np.ndarray, n_terms: int):
        self.ids, self.m, self.bounds, self.terms, self.times, self.n_terms = ids, m, bounds, terms, times, n_terms
        self.children: list[list[int]] = []
        self.leaves: dict[int, tuple] = {}
        self.limits: list[np.ndarray] = []

    def grow(self, documents: np.ndarray, depth: int, bound) -> tuple[int, np.ndarray, int]:
        """Add the node of documents that share their first ``depth`` terms; returns its number and its extremes.

        ``bound`` turns the extremes into a bound for every item. Children that would be small stay together in one leaf.
        """
        node = len(self.children)
        self.children.append([])
        self.limits.append(None)
        most, least = np.zeros(self.n_terms, np.int64), np.iinfo(np.int64).max
        rest = documents
        if len(documents) > LEAF:
            at = self.bounds[documents] + depth
            more = at < self.bounds[documents + 1]
            following = np.where(more, self.terms[np.minimum(at, len(self.terms) - 1)], -1)
            order = np.argsort(following, kind="stable")
            kinds, starts = np.unique(following[order], return_index=True)
            groups = np.split(documents[order], starts[1:])
            large = [g for kind, g in zip(kinds, groups) if kind >= 0 and len(g) >= LEAF]
            rest = np.concatenate([documents[:0], *(g for kind, g in zip(kinds, groups) if kind < 0 or len(g) < LEAF)])
            for group in large:
                child, m_most, m_least = self.grow(group, depth + 1, bound)
                self.children[node].append(child)
                most, least = np.maximum(most, m_most), min(least, m_least)
        if len(rest) < len(documents) and len(rest):
            child, m_most, m_least = self._leaf(rest, bound)
            self.children[node].append(child)
            most, least = np.maximum(most, m_most), min(least, m_least)
        elif len(rest):
            most, least = self._fill(node, rest)
        self.limits[node] = bound(most, least)
        return node, most, least

    def _leaf(self, documents: np.ndarray, bound) -> tuple[int, np.ndarray, int]:
        node = len(self.children)
        self.children.append([])
        most, least = self._fill(node, documents)
        self.limits.append(bound(most, least))
        return node, most, least

    def _fill(self, node: int, documents: np.ndarray) -> tuple[np.ndarray, int]:
        """Keep a leaf's documents term by term."""
        sizes = self.bounds[documents + 1] - self.bounds[documents]
        owner = np.repeat(np.arange(len(documents)), sizes)
        at = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + self.bounds[documents][owner]
        order = np.argsort(self.terms[at], kind="stable")
        terms, times, owner = self.terms[at][order], self.times[at][order], owner[order]
        most = np.zeros(self.n_terms, np.int64)
        np.maximum.at(most, terms, times)
        self.leaves[node] = (self.ids[documents], terms, owner, _strength(times, self.m[documents][owner]))
        return most, int(self.m[documents].min())

    def search(self, item: int, terms: np.ndarray, weights: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The best ``k`` of the documents in ``best`` and in the tree: scores and ids."""
        waiting = [0]
        while waiting:
            node = waiting.pop()
            limit = self.limits[node][item]
            # A document with an equal score may still win by its id.
            if limit <= 0 or (len(best[0]) == k and limit < best[0][-1]):
                continue
            # The last one is looked at first.
            waiting += sorted(self.children[node], key=lambda child: self.limits[child][item])
            if node in self.leaves:
                best = self._score(node, terms, weights, best, k)
        return best

    def _score(self, node: int, terms: np.ndarray, weights: np.ndarray, best: tuple, k: int) -> tuple[np.ndarray, np.ndarray]:
        ids, own, owner, strength = self.leaves[node]
        first, last = np.searchsorted(own, terms, "left"), np.searchsorted(own, terms, "right")
        n = last - first
        at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first, n)
        scores = np.zeros(len(ids), np.int64)
        np.add.at(scores, owner[at], np.repeat(weights, n) * strength[at])
        good = np.flatnonzero(scores >= (best[0][-1] if len(best[0]) == k else 1))
        if not len(good):
            return best
        scores, ids = np.concatenate([best[0], scores[good]]), np.concatenate([best[1], ids[good]])
        order = np.lexsort((ids, -scores))[:k]
        return scores[order], ids[order]


def _search(model: Broadcast, k: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order, items, at, terms, weights, n, total = model.value
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(items)

        def bound(most: np.ndarray, least: int) -> np.ndarray:
            return np.add.reduceat(weights * _strength(most, np.int64(least))[terms], at[:-1])

        def search(held: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(held).combine_chunks()
            lists = table["terms"].combine_chunks()
            bounds = np.append(0, np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))).astype(np.int64)
            own = order[lists.flatten().to_numpy()]
            times = table["times"].combine_chunks().flatten().to_numpy().astype(np.int64)
            ranked = np.lexsort((own, np.repeat(np.arange(len(lists)), np.diff(bounds))))
            m = 75 + 25 * table["size"].to_numpy() * n // total
            tree = Tree(table["doc_id"].fill_null(NO_ID).to_numpy(), m, bounds, own[ranked], times[ranked], len(order))
            tree.grow(np.arange(len(lists)), 0, bound)
            for i, (a, b) in enumerate(zip(at, at[1:])):
                best[i] = tree.search(i, terms[a:b], weights[a:b], best[i], k)

        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch.column("terms").flatten())
            if size > TREE_TERMS:
                search(held)
                held, size = [], 0
        if held:
            search(held)
        for item, (scores, ids) in zip(items, best):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), item)), pa.array(ids, mask=ids == NO_ID), pa.array(scores)], ["item", "doc_id", "score"])

    return read


def _search_block(docs: DataFrame, items: pd.DataFrame, k: int) -> DataFrame | None:
    """The best documents for each item of one block, with the item's place in it; None if nothing can be found."""
    spark = docs.sparkSession
    words, at = word_hashes(pa.array(items["text"], pa.string()), ALPHANUMERIC)
    wanted, terms = np.unique(words, return_inverse=True)
    if not len(wanted):
        return None
    path = fresh_path(spark, "term_vectors")
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_vectors(spark.sparkContext.broadcast(wanted)), VECTORS).write.parquet(path)
    vectors = spark.read.schema(VECTORS).parquet(path).where("size > 0")
    n, total = vectors.agg(F.count("*"), F.sum("size")).first()
    if not n:
        return None
    frequency = np.zeros(len(wanted), np.int64)
    held = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    for term, count in held:
        frequency[term] = count
    weight = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * int(df) + 1))) for df in frequency], np.int64)
    order = np.empty(len(wanted), np.int64)
    order[np.argsort(-frequency, kind="stable")] = np.arange(len(wanted))
    filled = np.flatnonzero(np.diff(at))
    model = spark.sparkContext.broadcast((order, filled, np.append(at[filled], at[-1]), order[terms], weight[terms], n, total))
    # Few large trees leave out more than many small ones.
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(int(frequency.sum()) / TREE_TERMS))
    found = vectors.where(F.size("terms") > 0).coalesce(tasks).mapInArrow(_search(model, k), "item long, doc_id long, score long")
    return top_k_per_group(found, ["item"], [F.col("score").desc(), F.col("doc_id").asc_nulls_last()], k, spread_cols=["doc_id"])


def search(docs: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """The ``k`` highest-scoring documents of each item, with ``rank`` from 1.

    ``docs`` holds ``doc_id`` and ``text``, ``items`` holds ``item_id`` and ``text``; other columns are ignored. Terms are runs
    of ASCII letters and digits and other characters beyond ASCII, A-Z counting as a-z. A term counts more if few
    documents hold it, if it occurs often and if the document is short; terms that an item repeats count each time.
    Documents without a term in common with the item are never found, nor is anything for a null text. Equal scores go
    by rising ``doc_id``, null last. Documents that repeat are found each. Items that repeat count once; those with the same
    ``item_id`` and different texts are ranked each.
    """
    out = docs.sparkSession.createDataFrame([], items.select("item_id").schema.add("rank", "integer").add("doc_id", "long").add("score", "long"))
    for block in _item_blocks(items):
        found = _search_block(docs, block, k)
        if found is not None:
            names = docs.sparkSession.createDataFrame([(i, x) for i, x in enumerate(block["item_id"])], T.StructType().add("item", "long").add("item_id", out.schema["item_id"].dataType))
            out = out.unionByName(found.join(F.broadcast(names), "item").select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score"))
    return out


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The twenty best documents for each benchmark item."""
    return search(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
