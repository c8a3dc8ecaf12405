"""Benchmark passages in documents, found by a prefix-filtered join of word windows.

A window is a run of consecutive item words, as long as the item allows up to the window
size. A document contains a window only if it contains the window's rarest shingle, so
that one shingle is all that is looked up. Where it occurs, its place in the window says
where the window would begin; that must lie within the text, and all words must agree.

The benchmark is the stated query set. It goes to the tasks in blocks of a fixed number of
words, and each block is held against all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm.words import ALPHANUMERIC, mix, slices, word_hashes

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SHINGLE = 3  # words in the shingles that the join looks up
BLOCK_WORDS = 2_000_000  # item words sent to the tasks at once: about 200 MB with their windows


def _runs(words: np.ndarray, width: int) -> np.ndarray:
    out = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        out = mix(out ^ words[k : k + len(out)], 1)
    return out


def item_windows(items: pd.DataFrame, size: int) -> list[dict]:
    """The windows of the items by width, each with its rarest shingle and the place of that."""
    words, at = word_hashes(pa.array(items["text"], pa.string()), ALPHANUMERIC)
    by_width: dict[int, list] = {}
    for item, a, b in zip(items["item_id"], at, at[1:]):
        if b > a:
            width = min(size, b - a)
            rows = np.lib.stride_tricks.sliding_window_view(words[a:b], width)
            by_width.setdefault(int(width), []).append((np.full(len(rows), item), rows))
    out = []
    for width, parts in by_width.items():
        owners, rows = np.concatenate([x for x, _ in parts]), np.concatenate([x for _, x in parts])
        k = min(SHINGLE, width)
        shingles = np.zeros((len(rows), width - k + 1), np.uint64)
        for j in range(k):
            shingles = mix(shingles ^ rows[:, j : j + width - k + 1], 1)
        _, which, times = np.unique(shingles, return_inverse=True, return_counts=True)
        place = times[which.reshape(shingles.shape)].argmin(axis=1)
        rarest = shingles[np.arange(len(rows)), place]
        order = np.argsort(rarest, kind="stable")
        maybe = np.zeros(1 << 20, bool)
        maybe[rarest & np.uint64(len(maybe) - 1)] = True
        out.append({"k": k, "width": width, "items": owners[order], "words": rows[order], "place": place[order], "rarest": rarest[order], "maybe": maybe})
    return out


def _found(words: np.ndarray, at: np.ndarray, group: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, window and first word of each occurrence of the group's windows."""
    shingles = _runs(words, group["k"])
    spots = np.flatnonzero(group["maybe"][shingles & np.uint64(len(group["maybe"]) - 1)])
    first, last = (np.searchsorted(group["rarest"], shingles[spots], side) for side in ("left", "right"))
    times = last - first
    spots = np.repeat(spots, times)
    windows = np.arange(len(spots)) - np.repeat(np.cumsum(times) - times, times) + np.repeat(first, times)
    text = np.searchsorted(at, spots, "right") - 1
    begin = spots - group["place"][windows]
    fits = (begin >= at[text]) & (begin + group["width"] <= at[text + 1])
    text, windows, begin = text[fits], windows[fits], begin[fits]
    for k in range(group["width"]):
        same = words[begin + k] == group["words"][windows, k]
        text, windows, begin = text[same], windows[same], begin[same]
    return text, windows, begin - at[text]


def _search(windows):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, at = word_hashes(batch.column("text"), ALPHANUMERIC)
            keys = batch.column("text_key").to_numpy()
            for group in windows.value:
                text, window, begin = _found(words, at, group)
                if len(text):
                    hits = pd.DataFrame({"text_key": keys[text], "item_id": group["items"][window], "begin": begin, "end": begin + group["width"]})
                    yield pa.RecordBatch.from_pandas(hits.drop_duplicates(), preserve_index=False)

    return read


def benchmark_hits(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """Distinct ``text_key``, ``item_id``, ``begin``, ``end``: words of a text that repeat an item.

    ``text_key`` is ``xxhash64(text)``. ``begin`` and ``end`` count words from 0, ``end``
    exclusive. Words are runs of ASCII letters, ASCII digits and non-ASCII characters, and A-Z
    count as a-z. An item without words, or without an id, matches nothing.
    """
    spark = docs.sparkSession
    texts = docs.where("text is not null").select("text", F.xxhash64("text").alias("text_key"))
    found = spark.createDataFrame([], "text_key long, item_id long, begin long, end long")
    block, words = [], 0

    def held_against(rows: list) -> DataFrame:
        sent = spark.sparkContext.broadcast(item_windows(pd.DataFrame(rows, columns=["item_id", "text"]), size))
        return texts.mapInArrow(_search(sent), found.schema)

    for row in items.where("item_id is not null and text is not null").select("item_id", "text").distinct().toLocalIterator():
        block.append(tuple(row))
        words += len(row["text"]) // 2 + 1
        if words > BLOCK_WORDS:
            found, block, words = found.union(held_against(block)), [], 0
    return (found.union(held_against(block)) if block else found).distinct()


def contamination(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """``docs`` without its text, with what of each row repeats benchmark items.

    Adds ``n_words``, ``n_hit`` (words inside a repeated window), ``item_ids`` (as sorted
    strings) and ``contaminated``. A null or empty text has no words and is clean. Rows that
    repeat are judged alike. Columns of ``docs`` with these names are replaced.
    """
    hits = benchmark_hits(docs, items, size).groupBy("text_key").agg(
        F.sort_array(F.collect_set(F.struct("begin", "end"))).alias("ranges"),
        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("found_ids"),
    )
    # Ranges sorted by their beginning: each adds what lies beyond the furthest end so far.
    covered = F.aggregate(
        "ranges",
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("to")),
        lambda x, r: F.struct(
            (x["n"] + F.greatest(F.lit(0), r["end"] - F.greatest(x["to"], r["begin"]))).alias("n"),
            F.greatest(x["to"], r["end"]).alias("to"),
        ),
        lambda x: x["n"],
    )
    hits = hits.select("text_key", covered.alias("covered"), "found_ids")
    # The other columns travel as one value, so their names can't clash with those used here.
    others = [c for c in docs.columns if c not in ("text", "n_words", "n_hit", "item_ids", "contaminated")]
    rest = F.struct(F.lit(0).alias("_"), *[docs["`" + c.replace("`", "``") + "`"] for c in others]).alias("rest")
    n_words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words")
    return docs.select(rest, n_words, F.xxhash64("text").alias("text_key")).join(hits, "text_key", "left").select(
        *[F.col("rest")[c].alias(c) for c in others], "n_words",
        F.coalesce("covered", F.lit(0)).alias("n_hit"),
        F.coalesce("found_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.col("covered").isNotNull().alias("contaminated"),
    )


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What of each document repeats the benchmark."""
    docs, items = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return contamination(docs.select("doc_id", "text"), items).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated",
    )
