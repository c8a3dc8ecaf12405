"""Column expressions used by the operators."""

from visitlens.functions.clock import day_key, epoch_seconds, event_time, hour_of_day, iso_weekday
from visitlens.functions.text import normalise_name, parse_int64, prefixed_name
from visitlens.functions.urls import click_host, form_decode, strip_www, web_domain

__all__ = [
    "click_host",
    "day_key",
    "epoch_seconds",
    "event_time",
    "form_decode",
    "hour_of_day",
    "iso_weekday",
    "normalise_name",
    "parse_int64",
    "prefixed_name",
    "strip_www",
    "web_domain",
]
