"""Scans of texts with very long runs, and which keys and numbers they report. All secrets and numbers here are made up."""

from __future__ import annotations

import base64
import random
import re
import time

from visitlens.llm.personal_data import NUMBER, strict_spans
from visitlens.llm.secret_scan import is_key, secrets_in


def der(tag: int, *parts: bytes) -> bytes:
    data = b"".join(parts)
    return bytes([tag, 0x82]) + len(data).to_bytes(2, "big") + data


def field(data: bytes) -> bytes:
    return len(data).to_bytes(4, "big") + data


def test_a_megabyte_without_a_break_takes_linear_time():
    for text in ("7" * 1_000_000, "eyJ" * 333_333, "1." * 500_000, "eyJ." * 250_000):
        start = time.monotonic()
        secrets_in(text)
        strict_spans(text)
        assert time.monotonic() - start < 5


def test_spans_are_those_of_the_plain_patterns():
    address = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choice("0127. a") for _ in range(rng.randrange(30)))
        plain = [m.span() for m in address.finditer(text) if all(int(x) <= 255 and len(x.lstrip("0")) < 4 for x in m[0].split("."))]
        assert [(a, b) for k, a, b in strict_spans(text) if k == 1] == plain


def test_only_private_keys_are_secrets():
    number, name = der(2, b"\x01" * 60), der(6, b"\x2a\x86")
    private = [
        der(0x30, der(2, b"\0"), *[number] * 8),
        der(0x30, der(2, b"\0"), der(0x30, name), der(4, b"\x01" * 40)),
        b"openssh-key-v1\0" + field(b"none") * 2 + field(b"") + (1).to_bytes(4, "big") + field(b"public") + field(b"private" * 9),
    ]
    public = [
        der(0x30, number, number),
        der(0x30, der(0x30, name), der(3, b"\0" + number)),
        field(b"ssh-rsa") + field(b"\x01\0\x01") + field(b"\x01" * 60),
        b"openssh-key-v1\0 and then some words that are no key at all",
    ]
    for data, secret in [(x, True) for x in private] + [(x, False) for x in public]:
        assert is_key(data) is secret
        assert any(k == 3 for _, k, _ in secrets_in(f"see {base64.b64encode(data).decode()} here")) is secret


def test_signed_tokens_are_found_within_other_text():
    header = base64.urlsafe_b64encode(b'{"alg":"HS256"}').decode().rstrip("=")
    text = f"a.b.c x{header}.abc.def, {header}.abc"
    start = text.index(header)
    assert [(a, b) for a, k, b in secrets_in(text) if k == 4] == [(start, start + len(header) + 8)]


def test_a_phone_number_ends_with_its_form():
    assert [m[0] for m in NUMBER.finditer("407-555-0100 24 hours, (407) 555-0100 9 to 5")] == ["407-555-0100", "(407) 555-0100"]
