"""URL to domain expressions.

Two rules are in use:

* the click-log rule (:func:`click_host`, :func:`click_domain`) works on form-encoded
  URLs, keeps the case of the host and accepts any characters in it (Unicode letters,
  underscores), because audience reports are keyed by the host exactly as clicked;
* the web-log rule (:func:`web_domain`) lower-cases plain URLs and keeps only hosts made
  of ASCII letters, digits, dots and hyphens, so that features and classifier inputs
  share one clean vocabulary.

Both take the host as the text after the scheme separator and after any user-info
part ending in ``@``, up to the first ``/``, ``?``, ``#`` or ``:``, and remove one
leading ``www.`` label (anchored, so ``awwwlane.example`` keeps its name).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode replacement character that the decoder emits for invalid UTF-8 bytes.
REPLACEMENT_CHAR = "�"

# Host after the first "://": skip user info up to the last "@" of the authority.
CLICK_HOST_PATTERN = r"://(?:[^/?#]*@)?([^/?#:@]*)"

# Host of an http(s) URL that is already lower-cased.
WEB_HOST_PATTERN = r"^https?://(?:[^/?#]*@)?([^/?#:@]*)"

# A clean web-log domain: ASCII letters, digits, dots and hyphens only.
WEB_DOMAIN_CHARS = r"\A[a-z0-9.-]+\z"

WWW_PREFIX = r"^www\."


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def form_decode(url: Column | str) -> Column:
    """Decode ``application/x-www-form-urlencoded`` text as UTF-8.

    ``+`` is a space and each ``%XX`` one byte. The result is null when an escape is
    malformed or the bytes are not valid UTF-8. Such bytes decode to the replacement
    character, so those that the input itself carries are taken out before the test.
    """
    raw = _col(url)
    without_own = F.regexp_replace(raw, f"(?i)%EF%BF%BD|{REPLACEMENT_CHAR}", "x")
    malformed = raw.rlike("%(?![0-9A-Fa-f]{2})")
    bad_bytes = F.try_url_decode(without_own).contains(REPLACEMENT_CHAR)
    return F.when(~malformed & ~bad_bytes, F.try_url_decode(raw))


def click_host(decoded: Column | str) -> Column:
    """Host of a decoded click URL, case kept; empty when there is none."""
    return F.regexp_extract(_col(decoded), CLICK_HOST_PATTERN, 1)


def strip_www(host: Column | str) -> Column:
    """Remove one leading ``www.`` label."""
    return F.regexp_replace(_col(host), WWW_PREFIX, "")


def web_domain(url: Column | str) -> Column:
    """Lower-case domain of an http(s) URL, or null when it is not a clean host."""
    host = F.regexp_extract(F.lower(_col(url)), WEB_HOST_PATTERN, 1)
    domain = strip_www(host)
    return F.when(domain.rlike(WEB_DOMAIN_CHARS), domain)
