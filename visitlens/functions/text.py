"""Text expressions: id parsing and feature-name normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+$"
EDGE_SPACE = r"^\s+|\s+$"
SEPARATOR_RUN = r"[\s-]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int64(text: Column | str) -> Column:
    """Text trimmed of surrounding white space and read as a 64-bit integer, else null."""
    trimmed = F.regexp_replace(_col(text), EDGE_SPACE, "")
    return F.when(trimmed.rlike(INTEGER_TEXT), trimmed.try_cast("bigint"))


def normalise_name(text: Column | str) -> Column:
    """Turn each run of white space or hyphens into ``_`` and lower-case the result.

    ``Kitchen Tools`` and ``kitchen-tools`` both give ``kitchen_tools``;
    ``Garden -- Yard`` gives ``garden_yard``. Dots and other characters are kept.
    """
    return F.lower(F.regexp_replace(_col(text), SEPARATOR_RUN, "_"))


def prefixed_name(prefix: str, text: Column | str) -> Column:
    """``prefix`` followed by the normalised text, e.g. ``shop_`` + category."""
    return F.concat(F.lit(prefix), normalise_name(text))
