"""Scores of texts under a two-word language model kept in a log-frequency Bloom filter.

The filter holds each word pair once for every level of its quantised count. A count is read
back by probing level after level until one is missing. With count c(h, w) of a pair,
c(h) of its first word and share p(w) of its second, the probability of w after h is

    (c(h, w) + m * p(w)) / (c(h) + m)

Its logarithm is a part that needs counts of w and one that needs counts of h. So the model is
cut into classes by word, as many classes are broadcast at once as a set number of bytes allows,
and each text's score is the sum of what these slices add, however large the corpus.

Counts are shuffled once: a class is cut further into segments by the hash of the pair, and the
task that gets all counts of a segment sums them up and fills the segment's own filter. They
travel as lists, one row for each segment and part of the corpus, not one for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm.words import mix, slices, word_hashes
from visitlens.session import fresh_path

END = np.uint64(0x5D1F3A9B7C2E4F60)
SLICE_BYTES = 64 << 20  # most that is broadcast at once, about
SEGMENT_PAIRS = 100_000  # in one segment of the filter, about
TEXT_BYTES = 8  # of training text for each different pair, about; a poor guess only makes segments larger or smaller
STEP = 1.5  # quotient of one level of counts and the next; level 1 is a count of 1, level 2 one of 2
PROBES = 4
BITS_EACH = 12
PRIOR = 50.0  # weight m of single words
LOW = np.uint64(4095)  # bits of a pair's hash that come from its second word


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts, each text with its end, and how many each has."""
    words, at = word_hashes(texts)
    return np.insert(words, at[1:], END), np.diff(at) + 1


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """Hashes of each token with the one before it; an end comes before each text."""
    before = np.concatenate([[END], tokens[:-1]])
    return (mix(mix(before, 5) ^ tokens, 6) & ~LOW) | (tokens & LOW)


def _segment(grams: np.ndarray, classes: int, segments: int) -> np.ndarray:
    """The segment of each word or pair; those of one class follow one another."""
    own = (mix(grams, 3) >> np.uint64(1)) % np.uint64(segments)
    return ((grams & LOW) % np.uint64(classes) * np.uint64(segments) + own).astype(np.int64)


def _count(classes: int, segments: int):
    """Counts of words and of pairs, in one row for each segment that a few million tokens have."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def counted() -> Iterator[pa.RecordBatch]:
            for pair in (False, True):
                grams, n = np.unique(np.concatenate([_pairs(x) for x in held] if pair else held), return_counts=True)
                segment = _segment(grams, classes, segments)
                order = np.argsort(segment)
                segment = segment[order]
                starts = np.flatnonzero(np.diff(segment, prepend=-1))
                lists = [pa.ListArray.from_arrays(np.append(starts, len(order)).astype(np.int32), x[order]) for x in (grams.view(np.int64), n.astype(np.int32))]
                columns = [pa.array(segment[starts]), pa.array(np.full(len(starts), pair)), *lists]
                rows = pa.RecordBatch.from_arrays(columns, ["segment", "pair", "grams", "n"])
                step = 1 + 100_000 * len(starts) // len(order)
                yield from (rows.slice(a, step) for a in range(0, len(starts), step))

        for batch in slices(batches, "text"):
            held.append(_tokens(batch.column("text"))[0])
            if sum(map(len, held)) > 4_000_000:
                yield from counted()
                held.clear()
        if held:
            yield from counted()

    return read


def _places(grams: np.ndarray, level: int, sizes: np.ndarray) -> list[np.ndarray]:
    """The bits that stand for each pair at a level, in filters of the given sizes."""
    return [(mix(grams, 100 * level + k) % sizes.astype(np.uint64)).astype(np.int64) for k in range(PROBES)]


def _fill(rows: pa.Table) -> pa.Table:
    """One segment of the model: its words with their counts, and a filter with every pair at every level up to its own."""

    def summed(own: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        grams, which = np.unique(pc.list_flatten(own["grams"]).to_numpy().view(np.uint64), return_inverse=True)
        return grams, np.bincount(which, pc.list_flatten(own["n"]).to_numpy(), len(grams)).astype(np.int64)

    words, counts = summed(rows.filter(pc.invert(rows["pair"])))
    pairs, n = summed(rows.filter(rows["pair"]))
    levels = np.where(n < 2, 1, np.floor(np.log(np.maximum(n, 2) / 2) / np.log(STEP) + 1e-9) + 2)
    bits = np.zeros(-(-int(levels.sum()) * BITS_EACH // 8) * 8 or 8, np.uint8)
    for level in range(1, int(levels.max(initial=0)) + 1):
        own = pairs[levels >= level]
        for at in _places(own, level, np.full(len(own), len(bits))):
            bits[at] = 1
    row = {"segment": rows["segment"][0].as_py(), "words": words.tobytes(), "counts": counts.tobytes(), "bits": np.packbits(bits).tobytes()}
    return pa.Table.from_pylist([row | {"total": int(counts.sum()), "kinds": len(words)}])


def _pair_counts(grams: np.ndarray, segment: np.ndarray, filters: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    """Counts by repeated probes, rounded down to their level; 0 for pairs that aren't held."""
    bits, starts, sizes = filters
    out = np.zeros(len(grams))
    left = np.arange(len(grams))
    level = 1
    while len(left):
        own = segment[left]
        seen = np.ones(len(left), bool)
        for at in _places(grams[left], level, sizes[own]):
            seen &= (bits[starts[own] + (at >> 3)] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)
        left = left[seen]
        out[left] = 1 if level == 1 else 2 * STEP ** (level - 2)
        level += 1
    return out


def _score(model: Broadcast, first: int, last: int, classes: int, segments: int, total: int, distinct: int):
    """What the words of the classes from ``first`` to before ``last`` add to each text's scores."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts, filters = model.value
        for batch in slices(batches, "text"):
            tokens, sizes = _tokens(batch.column("text"))
            owner = np.repeat(np.arange(len(sizes)), sizes)
            kind = (tokens & LOW) % np.uint64(classes)
            mine = np.flatnonzero((kind >= first) & (kind < last))
            kinds, which = np.unique(tokens[mine], return_inverse=True)
            place = np.minimum(np.searchsorted(words, kinds), max(0, len(words) - 1))
            count = np.where(words[place] == kinds, counts[place], 0) if len(words) else np.zeros(len(kinds), np.int64)
            share = (count + 1) / (total + distinct + 1)
            pairs, pair_of = np.unique(_pairs(tokens)[mine], return_inverse=True)
            joint = _pair_counts(pairs, _segment(pairs, classes, segments) - first * segments, filters)[pair_of]
            score = np.log10(joint + PRIOR * share[which]) - np.log10(count + PRIOR)[which]
            add = lambda x: pa.array(np.bincount(owner[mine], x, len(sizes)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("text_key"), pa.array(sizes.astype(np.int64)), add((count > 0)[which]), add(np.log10(share)[which]), add(score)],
                ["text_key", "n_tokens", "n_known", "base_score", "score"],
            )

    return read


def _slices_of(sizes: dict[int, int], classes: int) -> Iterator[tuple[int, int]]:
    """Runs of classes of about ``SLICE_BYTES`` each, the last one up to the last class."""
    first = held = 0
    for number in range(classes):
        own = sizes.get(number, 0)
        if held and held + own > SLICE_BYTES:
            yield first, number
            first, held = number, 0
        held += own
    yield first, classes


def _load(model: DataFrame, first: int, last: int, segments: int) -> tuple:
    """The words, counts and filters of some classes, as the tasks probe them."""
    rows = model.where(F.col("segment").between(first * segments, last * segments - 1)).select("segment", "words", "counts", "bits").collect()
    words, counts = (np.frombuffer(b"".join(r[k] for r in rows), kind) for k, kind in (("words", np.uint64), ("counts", np.int64)))
    order = np.argsort(words)
    # A segment without pairs is one empty byte, the first.
    starts, sizes = np.zeros((last - first) * segments, np.int64), np.full((last - first) * segments, 8)
    end = 1
    for r in rows:
        starts[r["segment"] - first * segments], sizes[r["segment"] - first * segments] = end, 8 * len(r["bits"])
        end += len(r["bits"])
    bits = np.frombuffer(b"\0" + b"".join(r["bits"] for r in rows), np.uint8)
    return words[order], counts[order], (bits, starts, sizes)


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """``docs`` without its text, with its scores under a model of the texts of ``training``.

    Adds ``n_tokens`` (words and one end), ``n_known`` (those that the training texts have),
    ``train_tokens``, ``base_score`` (log10 probability by single words, add-one smoothed) and
    ``score`` (log10 probability by the model). A null text counts as an empty one. Rows that
    repeat score alike. Without training texts every word is unknown.
    """
    spark = docs.sparkSession
    path = fresh_path(spark, "language_model")
    expected = (training.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // TEXT_BYTES
    classes = min(int(LOW) + 1, 1 + expected * BITS_EACH // 2 // SLICE_BYTES)
    segments = 1 + expected // classes // SEGMENT_PAIRS
    grams = training.select("text").mapInArrow(_count(classes, segments), "segment long, pair boolean, grams array<long>, n array<int>")
    kinds = "segment long, words binary, counts binary, bits binary, total long, kinds long"
    grams.groupBy("segment").applyInArrow(_fill, kinds).write.parquet(f"{path}/model")
    model = spark.read.schema(kinds).parquet(f"{path}/model")
    bytes_held = F.sum(F.length("words") + F.length("counts") + F.length("bits"))
    per_class = model.groupBy(F.floor(F.col("segment") / segments).alias("class")).agg(bytes_held, F.sum("total"), F.sum("kinds")).collect()
    total, distinct = sum(r[2] for r in per_class), sum(r[3] for r in per_class)
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    scores = "text_key long, n_tokens long, n_known double, base_score double, score double"
    for first, last in _slices_of({r[0]: r[1] for r in per_class}, classes):
        own = spark.sparkContext.broadcast(_load(model, first, last, segments))
        texts.mapInArrow(_score(own, first, last, classes, segments, total, distinct), scores).write.parquet(f"{path}/scores/slice={first}")
        own.destroy()
    scored = spark.read.schema(f"{scores}, slice int").parquet(f"{path}/scores").dropDuplicates(["text_key", "slice"]).groupBy("text_key").agg(
        F.first("n_tokens").alias("n_tokens"), F.sum("n_known").cast("long").alias("n_known"), F.sum("base_score").alias("base_score"), F.sum("score").alias("score")
    )
    rows = docs.withColumn("text_key", F.xxhash64(F.coalesce("text", F.lit("")))).drop("text", *scored.columns[1:], "train_tokens")
    return rows.join(scored, "text_key").withColumn("train_tokens", F.lit(total).cast("long")).drop("text_key")


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents; every seventh or so is held out from training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = docs.withColumn("held_out", held_out)
    return score_texts(docs, docs.where("not held_out")).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
