"""Packing against the tokenizer itself: every id lies in exactly one piece and no room is left over."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from visitlens.llm import packing
from visitlens.llm.packing import pack_documents, packed_documents

LONG = " ".join(f"word{i} Ünïté's 12:30 x" for i in range(3000))
TEXTS = [None, "", " \n ", "one", "Don't  stop\tNOW — ok", "<|endoftext|> is text", "İstanbul Å a\u0301b straße 東京 Ως x²", LONG, LONG, *(f"{'a b c ' * (i % 90)} {i}" for i in range(400))]


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_pieces_hold_every_id_once_without_padding(spark, tokenizer):
    model = Tokenizer.from_str(tokenizer)
    model.encode_special_tokens = True
    wanted = [[*model.encode(t or "", add_special_tokens=False).ids, 1] for t in TEXTS]
    docs = spark.createDataFrame([(i, t, "clashes", 7) for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string, rank int").repartition(3)
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, tokenizer, 128).collect():
        documents[r["doc_id"]].append((r["start"], np.frombuffer(r["ids"], "<u4").tolist()))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        assert r["length"] == len(r["ids"]) // 4 and r["doc_tokens"] == len(wanted[r["doc_id"]])
    for i, ids in enumerate(wanted):
        own = sorted(documents[i])
        assert [s for s, _ in own] == np.cumsum([0, *(len(x) for _, x in own[:-1])]).tolist()
        assert sum((x for _, x in own), []) == ids
    assert sorted(sequences) == list(range(len(sequences)))
    for own in sequences.values():
        own.sort()
        ends = np.cumsum([n for _, n in own])
        assert [o for o, _ in own] == [0, *ends[:-1]]
        assert ends[-1] == 128 or ends[-1] & (ends[-1] - 1) == 0
    assert sum(sum(n for _, n in own) < 128 for own in sequences.values()) < 8


def test_repeated_rows_and_null_numbers_are_packed_each(spark, tokenizer):
    docs = spark.createDataFrame([(None, "same text")] * 50, "doc_id long, text string")
    got = pack_documents(docs, tokenizer, 16).toPandas()
    assert got["length"].sum() == 150 and len(set(zip(got["sequence_id"], got["offset"]))) == len(got)
    assert pack_documents(docs.where("false"), tokenizer).count() == 0


def test_all_documents_are_packed(spark, sf001):
    got = packed_documents(spark, sf001).toPandas()
    assert got.groupby("doc_id")["length"].sum().equals(got.groupby("doc_id")["doc_tokens"].first().rename("length"))
    sizes = got.groupby("sequence_id")["length"].sum()
    assert (sizes < 2048).sum() <= 11 and got["doc_id"].nunique() == spark.read.parquet(f"{sf001}/documents.parquet").count()


def test_words_are_tokenised_once_whatever_their_case(tokenizer):
    model = Tokenizer.from_str(tokenizer)
    texts = ["Harbour HARBOUR harbour*** (Harbour)", "H\u0331at J\u030cET Ünï ÜNÏ I\u0307 DON'T 5%%% A_B"]

    class Shared:
        value = tokenizer

    batch = pa.RecordBatch.from_pydict({"row": [0, 1], "doc_id": [0, 1], "text": texts})
    found = [ids for part in packing._tokenise(Shared, 1, "<u4")(iter([batch])) for ids in part.column("ids").to_pylist()]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [[*model.encode(t, add_special_tokens=False).ids, 1] for t in texts]
    known = packing._model(tokenizer)[2]
    assert "harbour" in known and not known.keys() & {"Harbour", "HARBOUR"}
