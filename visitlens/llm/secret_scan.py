"""Secrets in texts, confirmed by their structure.

Patterns find assignments, access ids and long hex strings. Encoded keys and signed tokens
look like any other base64 or hex text, so a candidate is decoded first: it counts only if
nested lengths fill it exactly, as in DER and SSH keys, or if its first part is the JSON
header of a signed token.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm.words import slices

KINDS = ["assign", "access", "hex", "key", "token"]
BASE_KINDS = KINDS[:3]
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
ENCODED = re.compile(r"[A-Za-z0-9+/_-]{24,}={0,2}")
HEX_BYTES = re.compile(r"(?:[0-9a-f]{2}){24,}|(?:[0-9A-F]{2}){24,}")
ARMOUR = re.compile(r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]+)-----END [A-Z0-9 ]*PRIVATE KEY-----")
# Each run of letters is looked at once, with the two that follow it after points.
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])([A-Za-z0-9_-]++)(?=\.[A-Za-z0-9_-]++\.([A-Za-z0-9_-]*+))")
OPENSSH = b"openssh-key-v1\0"


def _decode(text: str) -> bytes:
    """The bytes of base64 text in either alphabet, with or without padding; else none."""
    plain = re.sub(r"\s", "", text).rstrip("=").translate(str.maketrans("-_", "+/"))
    try:
        return base64.b64decode(plain + "=" * (-len(plain) % 4), validate=True)
    except binascii.Error:
        return b""


def _der_parts(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of DER values that fill ``data`` exactly; else None."""
    parts, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size > 127:
            width = size & 127
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            size, at = int.from_bytes(data[at : at + width], "big"), at + width
        if at + size > len(data):
            return None
        parts.append((tag, data[at : at + size]))
        at += size
    return parts


def _is_openssh_key(data: bytes) -> bool:
    """Whether an OpenSSH private key's fields fill the bytes: cipher, key derivation, public keys, private part."""
    at, left = len(OPENSSH), 3
    while left and at + 4 <= len(data):
        at += 4 + int.from_bytes(data[at : at + 4], "big")
        left -= 1
    if left or at + 4 > len(data):
        return False
    left, at = int.from_bytes(data[at : at + 4], "big") + 1, at + 4
    while left and at + 4 <= len(data):
        at += 4 + int.from_bytes(data[at : at + 4], "big")
        left -= 1
    return not left and at == len(data)


def is_key(data: bytes) -> bool:
    """Whether the bytes are a private key: an OpenSSH one, or a DER sequence with private fields.

    Such a sequence begins with a version and holds the key as bytes, or as six numbers or more. Public keys
    and certificates have neither.
    """
    if data.startswith(OPENSSH):
        return _is_openssh_key(data)
    if data[:1] != b"\x30":
        return False
    outer = _der_parts(data)
    inner = _der_parts(outer[0][1]) if outer and len(outer) == 1 else None
    tags = [tag for tag, _ in inner or []]
    return tags[:1] == [2] and (4 in tags or tags.count(2) >= 6) and set(tags) <= {2, 4, 0x30, 0xA0, 0xA1}


def _signed_tokens(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of signed tokens: a header, a body and a signature with points between them."""
    done = 0
    for m in SIGNED.finditer(text):
        start = text.find("eyJ", m.start(), m.end())
        if start >= done and start >= 0:
            done = m.end(2)
            if is_signed_token(text[start : m.end()]):
                yield start, done


def is_signed_token(header: str) -> bool:
    """Whether base64 text is the header of a signed token: a JSON object with an algorithm."""
    try:
        found = json.loads(_decode(header))
    except (ValueError, RecursionError):
        return False
    return isinstance(found, dict) and isinstance(found.get("alg"), str)


def secrets_in(text: str) -> list[tuple[int, int, int]]:
    """Start, place in ``KINDS`` and end of every secret, in that order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    armoured = [(m.start(), 3, m.end()) for m in ARMOUR.finditer(text) if is_key(_decode(m[1]))]
    keys = [(m.start(), 3, m.end()) for m in ENCODED.finditer(text) if m[0][0] in "MAb" and is_key(_decode(m[0]))]
    keys += [(m.start(), 3, m.end()) for m in HEX_BYTES.finditer(text) if is_key(bytes.fromhex(m[0]))]
    found += armoured + [x for x in keys if not any(a <= x[0] < b for a, _, b in armoured)]
    found += [(a, 4, b) for a, b in _signed_tokens(text)]
    return sorted(set(found))


SPANS = "array<struct<kind:string,start:int,end:int>>"


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for batch in slices(batches, "text"):
        found = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in secrets_in(t or "")] for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], [*batch.schema.names, "secrets"])


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with ``secrets``, the spans found in each whole ``text`` by start, then kind.

    Places count code points from 0, ends exclusive. A null or empty text has none. Other
    columns stay as they are, but for one named ``secrets``, which is replaced.
    """
    docs = docs.drop("secrets")
    kinds = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(_scan, f"{kinds}, secrets {SPANS}")


def redact(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; overlapping ones share a mark."""
    piece = lambda x, s: F.when(s["end"] <= x["to"], x).otherwise(
        F.struct(
            F.when(s["start"] < x["to"], x["out"]).otherwise(F.concat(x["out"], F.substring("text", x["to"] + 1, s["start"] - x["to"]), F.lit(mark))).alias("out"),
            s["end"].alias("to"),
        )
    )
    begin = F.struct(F.lit("").alias("out"), F.lit(0).alias("to"))
    clean = F.aggregate("secrets", begin, piece, lambda x: F.concat(x["out"], F.substring("text", x["to"] + 1, F.length("text"))))
    found = find_secrets(docs)
    return found.withColumn("text", F.when(F.size("secrets") > 0, clean).otherwise(F.col("text"))).select(docs.columns)


def listed(spans: str) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document, counted and listed by place."""
    rows = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")).drop("text")
    rows = rows.withColumn("base", F.filter("secrets", lambda x: x["kind"].isin(BASE_KINDS)))
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return rows.select("doc_id", *map(count, BASE_KINDS), F.sha2(listed("base"), 256).alias("base_sha256"), listed("secrets").alias("spans"))
