"""Personal data in texts, with weak supervision for what patterns alone can't decide.

E-mail addresses, IP addresses, card numbers and international phone numbers have strict
patterns. Other numbers may be phone numbers too. On those, labelers vote: their form (a
pattern), known area codes (a gazetteer) and the words around them (context). Expectation
maximisation finds how reliable each labeler is from their agreement alone, and its
posteriors train a classifier on votes and shape, which decides on each number.

Votes and shape together take a few hundred values at most. Only the number of candidates for
each value comes to the driver.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm.secret_scan import SPANS, listed
from visitlens.llm.words import slices

KINDS = ["email", "ip", "card", "phone"]
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match begins where its digits do; looking further inside a long run of digits would find nothing.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
FORM = re.compile(r"\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}|[0-9]{3}([-. ])[0-9]{3}\1[0-9]{4}")
# A number ends where a complete form does, or else as far on as it goes.
NUMBER = re.compile(rf"(?:(?<![0-9])(?:{FORM.pattern})|\(?[0-9][0-9\x20().-]{{5,18}}[0-9])(?![0-9A-Za-z])")
NEAR = re.compile(r"(phone|call|mobile|tel|fax|contact|whatsapp)\W", re.I)
OTHER = re.compile(r"(total|page|version|isbn|order|invoice|id)\W", re.I)
LABELERS = 3
SHAPES = 4


def _luhn(digits: str) -> bool:
    values = [int(x) for x in reversed(digits)]
    return sum(values[::2] + [sum(divmod(2 * x, 10)) for x in values[1::2]]) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of ``EMAIL``, looked for around each @ so that long words cost no more."""
    at, done = text.find("@"), 0
    while at >= 0:
        first = at
        while first > done and (text[first - 1].isascii() and (text[first - 1].isalnum() or text[first - 1] in "._%+-")):
            first -= 1
        m = EMAIL.match(text, first) if first < at else None
        if m:
            yield m.span()
            done = m.end()
        at = text.find("@", max(at + 1, done))


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """Place in ``KINDS``, start and end of all matches of the strict patterns, in order."""
    digits = lambda m: re.sub(r"[^0-9]", "", m[0])
    found = [(0, a, b) for a, b in _emails(text)]
    found += [(1, *m.span()) for m in IP.finditer(text) if all(len(x.lstrip("0")) < 4 and int(x) <= 255 for x in m[0].split("."))]
    found += [(2, *m.span()) for m in CARD.finditer(text) if 16 <= len(digits(m)) <= 19 and _luhn(digits(m))]
    return found + [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits(m)) <= 15]


def votes_on(text: str, start: int, end: int) -> int:
    """A number's votes and shape as one code: base 3 votes (0 no, 1 abstains, 2 yes), then shape."""
    number, around = text[start:end], text[max(0, start - 30) : start]
    digits = re.sub(r"[^0-9]", "", number)
    form = 2 if FORM.fullmatch(number) else 0
    # Area and exchange codes of the North American plan begin with 2 to 9.
    area = 2 if len(digits) == 10 and digits[0] > "1" and digits[3] > "1" and digits[1:3] != "11" else 0 if len(digits) != 11 else 1
    context = 2 if NEAR.search(around) else 0 if OTHER.search(around) else 1
    shape = (number[0] == "(") + 2 * (len(digits) == 10)
    return ((form * 3 + area) * 3 + context) * SHAPES + shape


def reliabilities(votes: np.ndarray, counts: np.ndarray, passes: int = 50) -> np.ndarray:
    """Posterior of each vote pattern by expectation maximisation; votes that abstain don't count."""
    truth = np.clip(np.where(votes == 2, 0.9, np.where(votes == 0, 0.1, 0.5)).mean(axis=1), 0.05, 0.95)
    for _ in range(passes):
        prior = (truth @ counts + 1) / (counts.sum() + 2)
        yes = ((votes == 2) * (truth * counts)[:, None]).sum(0) + 0.9
        no = ((votes == 0) * (truth * counts)[:, None]).sum(0) + 0.1
        wrong = ((votes == 2) * ((1 - truth) * counts)[:, None]).sum(0) + 0.1
        right = ((votes == 0) * ((1 - truth) * counts)[:, None]).sum(0) + 0.9
        hit, miss = yes / (yes + no), wrong / (wrong + right)
        odds = np.log(prior / (1 - prior)) + ((votes == 2) * np.log(hit / miss) + (votes == 0) * np.log((1 - hit) / (1 - miss))).sum(1)
        truth = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return truth


def accepted_codes(counts: dict[int, int]) -> list[int]:
    """The codes that a logistic classifier takes for phone numbers, trained on the posteriors."""
    if not counts:
        return []
    codes, n = np.array(list(counts)), np.array(list(counts.values()), float)
    votes = np.stack([codes // SHAPES // 3**k % 3 for k in reversed(range(LABELERS))], axis=1)
    truth = reliabilities(votes, n)
    shape = codes % SHAPES
    x = np.column_stack([np.ones(len(codes)), votes - 1, shape % 2, shape // 2]).astype(float)
    weights = np.zeros(x.shape[1])
    for _ in range(500):
        weights += 0.5 * (x.T @ (n * (truth - 1 / (1 + np.exp(-x @ weights)))) / n.sum() - 0.001 * weights)
    return [int(c) for c, z in zip(codes, x @ weights) if z > 0]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
    for batch in slices(batches, "text"):
        sure, maybe = [], []
        for text in batch.column("text").to_pylist():
            found = strict_spans(text or "")
            sure.append([{"kind": KINDS[k], "start": a, "end": b} for k, a, b in found])
            rest = [m.span() for m in NUMBER.finditer(text or "")]
            rest = [(a, b) for a, b in rest if not any(a < d and c < b for _, c, d in found)]
            maybe.append([{"kind": "phone", "start": a, "end": b, "code": votes_on(text, a, b)} for a, b in rest])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sure, pa.list_(pa.struct(span))), pa.array(maybe, pa.list_(pa.struct([*span, ("code", pa.int32())])))],
            ["doc_id", "sure", "maybe"],
        )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``sure`` (strict matches) and ``added`` (what the classifier adds) for each row.

    Each whole ``text`` is read; a null or empty one has no spans. Places count code points from
    0, ends exclusive. Other columns are ignored.
    """
    kinds = f"doc_id long, sure {SPANS}, maybe {SPANS.replace('end:int', 'end:int,code:int')}"
    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_scan, kinds).checkpoint()
    counts = found.select(F.explode("maybe.code").alias("code")).groupBy("code").count().collect()
    codes = F.array(*map(F.lit, accepted_codes({r["code"]: r["count"] for r in counts}))).cast("array<int>")
    added = F.transform(F.filter("maybe", lambda x: F.array_contains(codes, x["code"])), lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    return found.select("doc_id", "sure", added.alias("added"))


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of every document, counted and listed by kind and place."""
    rows = find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    order = F.array(*map(F.lit, KINDS))
    every = F.sort_array(F.transform(F.concat("sure", "added"), lambda x: F.struct(F.array_position(order, x["kind"]).alias("at"), x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"))))
    count = lambda kind: F.size(F.filter("sure", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return rows.withColumn("every", every).select("doc_id", *map(count, KINDS), F.sha2(listed("sure"), 256).alias("base_sha256"), listed("every").alias("spans"))
