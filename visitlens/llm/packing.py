"""Documents packed into training sequences of a fixed length, shortest pack first.

Documents are tokenised once. What is longer than a sequence is cut into whole sequences and a rest. The
rests are packed by their lengths alone: a histogram says how many there are of each length, and the longest
go first, always into the packs that hold least so far. Packs with the same contents are handled together, by
their number, so the work depends on the sequence length and not on the number of documents. At last each rest
learns from its length, and its rank among the rests of that length, which pack it lies in.

There are just as many packs as the tokens need, so no room is left over: a rest that fits into no pack is cut
where the emptiest one ends, which happens only when packs are nearly full. What doesn't fill a last whole
sequence goes into a few short ones whose lengths are powers of two.
"""

from __future__ import annotations

import heapq
import os
import string
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from visitlens.llm.words import slices
from visitlens.session import fresh_path

SEQUENCE = 2048
MARKS = ".,;:!?*#$%&|<>()\""
END = 1  # token behind each document
SPREAD = 64  # ranks are counted in so many groups for each length, as many documents may share a length
KNOWN_WORDS = 1_000_000  # words whose tokens a worker remembers, about
TOKENS = "row long, doc_id long, ids binary, tokens long"
PIECES = "doc_id long, start long, ids binary, length long, doc_tokens long, sequence_id long, offset long"


@lru_cache(maxsize=1)
def _model(tokenizer: str) -> tuple[Tokenizer, np.ndarray, dict[str, bytes]]:
    """The tokenizer, which of its tokens end a word, and the ids of words seen, kept by a worker from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    model = Tokenizer.from_str(tokenizer)
    model.no_truncation()
    model.no_padding()
    model.encode_special_tokens = True  # their strings in a text are ordinary text
    ends = np.zeros(model.get_vocab_size(), bool)
    suffix = getattr(model.model, "end_of_word_suffix", None)
    if suffix:
        ends[[i for token, i in model.get_vocab().items() if token.endswith(suffix)]] = True
    return model, ends, {}


def ignores_case(model: Tokenizer) -> bool:
    """Whether a tokenizer takes A-Z as a-z."""
    ordinary = [t for t in model.get_added_tokens_decoder().values() if not t.special]  # found before letters change
    return not ordinary and model.normalizer is not None and model.normalizer.normalize_str(string.ascii_uppercase) == string.ascii_lowercase


def _lower(texts: pa.Array) -> pa.Array:
    """Texts with A-Z as a-z, so that fewer words differ. Texts with an accent apart behind a capital stay, as
    some small letters join with accents that their capitals don't join with."""
    return pc.if_else(pc.match_substring_regex(texts, r"[A-Z]\p{M}"), texts, pc.ascii_lower(texts))


def _parts(word: str) -> list[str]:
    """A word and the marks behind it, which share no token."""
    stem = word.rstrip(MARKS)
    return [stem, word[len(stem) :]] if stem != word and stem[-1:].isalpha() else [word]


def _learn(model: Tokenizer, ends: np.ndarray, words: list[str], kind: str) -> Iterator[tuple[str, bytes]]:
    """Words with the bytes of their token ids.

    Words of letters alone are tokenised many at a time and told apart by the tokens that end a word. Where their
    number isn't that of the words, these are tokenised one by one like the others.
    """
    plain = [w for w in words if w.isalpha()] if ends.any() else []
    single = [w for w in words if not w.isalpha()] if plain else words
    runs = [plain[a : a + 1000] for a in range(0, len(plain), 1000)]
    for run, found in zip(runs, model.encode_batch_fast([" ".join(run) for run in runs], add_special_tokens=False)):
        ids = np.array(found.ids, kind)
        stops = (np.flatnonzero(ends[ids]) + 1) * ids.itemsize
        if len(stops) == len(run):
            flat = ids.tobytes()
            yield from ((word, flat[a:b]) for word, a, b in zip(run, [0, *stops[:-1].tolist()], stops.tolist()))
        else:
            single = single + run
    for word, found in zip(single, model.encode_batch_fast(single, add_special_tokens=False)):
        yield word, np.array(found.ids, kind).tobytes()


def _tokenise(tokenizer: Broadcast, end: int, kind: str):
    """Token ids of whole texts. No token spans words, so each word is tokenised once."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, ends, known = _model(tokenizer.value)
        last = np.array(end, kind).tobytes()
        caseless = ignores_case(model)
        for batch in slices(batches, "text"):
            texts = pc.fill_null(batch.column("text"), "")
            texts = pc.ascii_split_whitespace(_lower(texts) if caseless else texts)
            words = texts.flatten().dictionary_encode()
            kinds = words.dictionary.to_numpy(zero_copy_only=False).tolist()
            found = [*map(known.get, kinds)]
            gaps = [i for i, ids in enumerate(found) if ids is None]
            new = {kinds[i]: _parts(kinds[i]) for i in gaps}
            known.update(_learn(model, ends, list({p for parts in new.values() for p in parts if p not in known}), kind))
            known.update((w, b"".join(known[p] for p in parts)) for w, parts in new.items() if len(parts) > 1)
            for i in gaps:
                found[i] = known[kinds[i]]
            parts = pa.array([*found, last], pa.large_binary())
            if len(known) > KNOWN_WORDS:
                known.clear()
                known.update(zip(kinds, found))
            # The end counts as one more word of each text; all words' ids one after another are the ids of all texts.
            stops = np.cumsum(pc.list_value_length(texts).to_numpy(zero_copy_only=False))
            order = np.insert(words.indices.to_numpy(zero_copy_only=False), stops, len(kinds))
            _, offsets, data = parts.take(pa.array(order)).buffers()
            bounds = np.frombuffer(offsets, np.int64)[np.append(0, stops + np.arange(1, len(stops) + 1))]
            ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(stops), [None, pa.py_buffer(bounds.tobytes()), data])
            tokens = pa.array(np.diff(bounds) // len(last))
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), ids.cast(pa.binary()), tokens], ["row", "doc_id", "ids", "tokens"])

    return read


def pack_lengths(histogram: dict[int, int], size: int = SEQUENCE) -> tuple[dict[int, list[tuple]], int]:
    """Where rests of each length go, and the number of packs.

    ``histogram`` counts the rests of each length below ``size``. The answer has, for each length, rows
    ``(first, last, start, n, pack, offset)``: of the rests ranked from ``first`` to before ``last``, the ``n`` tokens
    from ``start`` lie at ``offset`` of the packs numbered from ``pack`` in the same order.
    """
    total = sum(length * n for length, n in histogram.items())
    whole = total // size
    short = [1 << bit for bit in range(size.bit_length()) if total % size >> bit & 1]
    # Packs by the room they have: (-room, first pack, number of packs, length of a full pack).
    packs = [(-size, 0, whole, size)] * (whole > 0) + [(-x, whole + i, 1, x) for i, x in enumerate(short)]
    heapq.heapify(packs)
    # Rests still to place by their length: (length of the whole rest, first rank, number, where what is left starts).
    left: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list, {k: [(k, 0, n, 0)] for k, n in histogram.items() if n})
    placed: dict[int, list[tuple]] = defaultdict(list)
    for length in range(size - 1, 0, -1):
        while left[length]:
            whole_rest, rank, n, start = left[length].pop()
            room, pack, many, full = heapq.heappop(packs)
            k, used = min(n, many), min(length, -room)
            placed[whole_rest].append((rank, rank + k, start, used, pack, full + room))
            if k < many:
                heapq.heappush(packs, (room, pack + k, many - k, full))
            if -room > used:
                heapq.heappush(packs, (room + used, pack, k, full))
            if length > used:
                left[length - used].append((whole_rest, rank, k, start + used))
            if k < n:
                left[length].append((whole_rest, rank + k, n - k, start))
    return dict(placed), whole + len(short)


def _cut(placed: dict[int, np.ndarray], packs: int, size: int, kind: str):
    """The pieces of each document: its whole sequences, then where its rest lies."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, ids, tokens, rank, full in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "ids", "tokens", "rank", "full"))):
                rest, ids = tokens % size, np.frombuffer(ids, kind).astype("<u4").tobytes()
                rows += [(doc_id, k * size, ids[4 * k * size : 4 * (k + 1) * size], size, tokens, packs + full + k, 0) for k in range(tokens // size)]
                if rest:
                    spots = placed[rest]
                    for first, _, start, n, pack, offset in spots[(spots[:, 0] <= rank) & (rank < spots[:, 1])].tolist():
                        start += tokens - rest
                        rows.append((doc_id, start, ids[4 * start : 4 * (start + n)], n, tokens, pack + rank - first, offset))
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
            columns = list(zip(*rows)) or [[]] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "start", "ids", "length", "doc_tokens", "sequence_id", "offset"])

    return read


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE, end: int = END) -> DataFrame:
    """Pieces of documents in sequences of ``size`` tokens, one row for each piece.

    ``tokenizer`` is the text of a tokenizer file whose tokens hold no white space, and no letters with punctuation. ``docs`` holds ``doc_id``
    and ``text``; other columns are ignored. A document is its token ids and ``end``; a null text counts as empty.
    A piece has the document's ``doc_id`` and ``doc_tokens``, its ``start`` in the document, its ``ids`` as
    little-endian 32-bit numbers, its ``length``, and its place: ``sequence_id`` and ``offset``. Rows that repeat
    are packed each. Without documents there are no pieces.
    """
    spark = docs.sparkSession
    kind = "<u2" if Tokenizer.from_str(tokenizer).get_vocab_size() <= 1 << 16 else "<u4"  # as stored in between
    path = fresh_path(spark, "tokens")
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    numbered.mapInArrow(_tokenise(spark.sparkContext.broadcast(tokenizer), end, kind), TOKENS).write.parquet(path)
    tokens = spark.read.schema(TOKENS).parquet(path).withColumn("_rest", F.col("tokens") % size).withColumn("_group", F.xxhash64("row") % SPREAD)
    groups = tokens.groupBy("_rest", "_group").agg(F.count("*").alias("_n"), F.sum(F.floor(F.col("tokens") / size)).alias("_full")).checkpoint()
    # One row for each length and group of ranks, however many documents there are.
    before = Window.partitionBy("_rest").orderBy("_group")
    all_before = Window.orderBy("_rest", "_group")
    firsts = groups.select(
        "_rest", "_group", (F.sum("_n").over(before) - F.col("_n")).alias("_rank0"), (F.sum("_full").over(all_before) - F.col("_full")).alias("_full0")
    )
    histogram = {r[0]: r[1] for r in groups.where("_rest > 0").groupBy("_rest").agg(F.sum("_n")).collect()}
    placed, packs = pack_lengths(histogram, size)
    in_group = Window.partitionBy("_rest", "_group").orderBy("row")
    full = F.floor(F.col("tokens") / size)
    ranked = tokens.join(F.broadcast(firsts), ["_rest", "_group"]).select(
        "doc_id", "ids", "tokens",
        (F.col("_rank0") + F.row_number().over(in_group) - 1).alias("rank"),
        (F.col("_full0") + F.sum(full).over(in_group) - full).alias("full"),
    )
    return ranked.mapInArrow(_cut({k: np.array(v, np.int64) for k, v in placed.items()}, packs, size, kind), PIECES)


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where the pieces of all documents lie, with a checksum of their ids."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        pieces = pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), file.read())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
