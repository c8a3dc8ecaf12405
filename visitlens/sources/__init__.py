"""Readers and writers for the workflows' inputs and outputs."""

from visitlens.sources.files import (
    read_click_log,
    read_cohort_document,
    read_json_lines,
    read_ratings,
    read_table,
    read_tsv,
    write_json_report,
    write_parquet,
    write_quarantine,
    write_tsv_report,
)
from visitlens.sources.messages import decode_messages, encode_messages, from_position

__all__ = [
    "decode_messages",
    "encode_messages",
    "from_position",
    "read_click_log",
    "read_cohort_document",
    "read_json_lines",
    "read_ratings",
    "read_table",
    "read_tsv",
    "write_json_report",
    "write_parquet",
    "write_quarantine",
    "write_tsv_report",
]
