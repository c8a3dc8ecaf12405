"""Streaming shop-event jobs on a message stream (Kafka or a file stand-in).

* :func:`hourly_sales` - event-time hourly sales measures with a watermark, emitted in
  update mode: each changed window is re-emitted with its full totals, and events for
  windows that ended at or before the watermark are dropped;
* :func:`start_routing` - routes views and buys into date-partitioned JSON folders
  through file sinks, which commit each micro-batch exactly once;
* :func:`item_counts` - running per-user item view and buy counts;
* :func:`unique_events` - each event once, although the topic delivers some twice;
* :func:`abandoned_carts` - items put into the cart by users who then buy nothing for a day.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from visitlens.functions import day_key
from visitlens.operators import matrix as mx
from visitlens.operators import shop as ops
from visitlens.sources import decode_messages, schemas
from visitlens.sources.messages import parsed_objects, typed_field
from visitlens.streaming.io import start

DEFAULT_WATERMARK = "1 hour"


def decoded_events(messages: DataFrame) -> DataFrame:
    """Decode a message stream into typed event columns."""
    return decode_messages(messages, schemas.SHOP_EVENT, ())


def hourly_sales(
    messages: DataFrame, watermark: str = DEFAULT_WATERMARK, by_category: bool = False
) -> DataFrame:
    """Hourly sales measures of a message stream, bounded by an event-time watermark."""
    events = ops.timed(decoded_events(messages)).withWatermark("_event_ts", watermark)
    if by_category:
        events = ops.with_shop_category(events)
        return ops.window_sales(events, "1 hour", by=["shop_category"]).drop("end_ts")
    return ops.window_sales(events, "1 hour")


def sales_messages(hourly: DataFrame) -> DataFrame:
    """Hourly rows as JSON message values (no key)."""
    return ops.sales_messages(hourly)


def start_routing(
    messages: DataFrame, prefix: str, checkpoint: str, trigger=None
) -> list[StreamingQuery]:
    """Append views and buys to ``<prefix>/<route>`` partitioned by ``date_rep``.

    One file-sink query per route, each with its own checkpoint, so a stop and
    restart resumes from the last committed offsets and never writes a message twice.
    """
    routed = ops.route_events(decoded_events(messages)).withColumn("date_rep", F.col("date"))
    queries = []
    for route in ops.ROUTES:
        queries.append(
            start(
                routed.where(F.col("event_type") == route),
                f"{checkpoint.rstrip('/')}/{route}",
                "append",
                sink_format="json",
                path=f"{prefix.rstrip('/')}/{route}",
                partition_by=["date_rep"],
                trigger=trigger,
            )
        )
    return queries


def item_counts(messages: DataFrame) -> DataFrame:
    """Running ``(uid, feature, n)`` counts of complete views and buys."""
    return mx.user_item_counts(mx.item_events(decoded_events(messages)))


# How long after its last delivery a message is remembered, in arrival time.
REMEMBERED = "1 day"
# Messages, and users, share their state in so many groups: a call for each would take far longer than its work.
STATE_GROUPS = 2**12


def _first_deliveries(remembered_ms: int, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The messages of a group that are new. Its state is their digests, and the arrival time until which each is kept.

    How far arrivals had come when a message was read is known from the next batch on; until then its time is 0.
    """
    now = state.getCurrentWatermarkMs()
    digests, until = state.get if state.exists else ([], [])
    kept = {digest: time or now + remembered_ms for digest, time in zip(digests, until) if time == 0 or time >= now}
    for frame in rows:
        new = []
        for value, digest in zip(frame["value"], frame["digest"]):
            if digest not in kept:
                new.append(value)
            kept[digest] = 0
        if new:
            yield pd.DataFrame({"value": new})
    state.update((list(kept), list(kept.values())))


def unique_events(messages: DataFrame, remembered: str = REMEMBERED) -> DataFrame:
    """Every distinct message that is a whole JSON object once, decoded, with its UTC day as ``date``.

    Messages with exactly the same text are deliveries of one event. No message is dropped for being
    late: the watermark only tells how far arrivals have come, so that messages not delivered again for
    ``remembered`` can be forgotten. That time covers the hour within which a topic repeats itself and how
    far one partition may be read behind another.
    """
    share = F.pmod(F.xxhash64("value"), F.lit(STATE_GROUPS)).alias("share")
    arrivals = messages.where(F.col("value").isNotNull()).withWatermark("kafka_ts", remembered)
    remembered_ms = pd.Timedelta(remembered) // pd.Timedelta("1 ms")
    first = arrivals.select("value", "kafka_ts", F.sha2("value", 256).alias("digest"), share).groupBy("share").applyInPandasWithState(
        lambda _, rows, state: _first_deliveries(remembered_ms, rows, state),
        "value string",
        "digests array<string>, until array<long>",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    fields = [typed_field(F.col("_obj"), f.name, f.dataType).alias(f.name) for f in schemas.SHOP_EVENT.fields]
    whole = parsed_objects(first, []).where(F.col("_obj").isNotNull()).select(*fields)
    return whole.withColumn("date", day_key("timestamp"))


# How long after putting an item into the cart a user has to buy something.
CART_MS = 24 * 3_600_000
CART_MOVES = ["uid", "event_type", "item_id", "timestamp"]
CART_STATE = "uids array<string>, types array<string>, items array<string>, times array<long>"


def _needed_buys(buys: Iterable[int]) -> list[int]:
    """Sorted purchase times without those whose neighbours are a day apart at most.

    Any cart that such a purchase settles is settled by the next one too, so two or three a day are kept.
    """
    kept: list[int] = []
    for time in sorted(set(buys)):
        while len(kept) > 1 and time - kept[-2] <= CART_MS:
            kept.pop()
        kept.append(time)
    return kept


def _open_carts(carts: Iterable[tuple[str, int]], buys: list[int]) -> set[tuple[str, int]]:
    """Distinct items and cart times without a purchase within a day from then on."""
    ends = [*buys, math.inf]
    return {(item, time) for item, time in carts if ends[bisect_left(ends, time)] > time + CART_MS}


def _watch_carts(key: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Carts of a group of users whose day has passed without a purchase; the state holds open carts and recent purchases."""
    now = state.getCurrentWatermarkMs()
    carts: defaultdict[str, set[tuple[str, int]]] = defaultdict(set)
    buys: defaultdict[str, list[int]] = defaultdict(list)
    if state.exists:
        for uid, kind, item, time in zip(*state.get):
            carts[uid].add((item, time)) if kind == "cart" else buys[uid].append(time)
    for frame in () if state.hasTimedOut else rows:
        for uid, kind, item, time in zip(*(frame[c].tolist() for c in CART_MOVES)):
            if kind == "buy":
                buys[uid].append(time)
            # A cart whose day is over has been decided on; this is a repeated or very late message.
            elif time + CART_MS >= now:
                carts[uid].add((item, time))
    over, kept = [], []
    for uid in carts.keys() | buys.keys():
        needed = _needed_buys(buys[uid])
        for item, time in _open_carts(carts[uid], needed):
            if time + CART_MS < now:
                over.append((uid, item, time))
            else:
                kept.append((uid, "cart", item, time))
        kept += [(uid, "buy", None, time) for time in needed if time + CART_MS >= now]
    if over:
        yield pd.DataFrame(over, columns=["uid", "item_id", "cart_ts"])
    if kept:
        state.update(tuple(map(list, zip(*kept))))
        state.setTimeoutTimestamp(max(now, min(time for *_, time in kept) + CART_MS) + 1)
    elif state.exists:
        state.remove()


def abandoned_carts(messages: DataFrame, lateness: str = DEFAULT_WATERMARK) -> DataFrame:
    """``uid``, ``item_id`` and ``cart_ts`` of each item in a cart whose user buys nothing for a day after.

    Time passes as messages arrive, so a wrong timestamp closes no cart early. A cart is decided on
    ``lateness`` after its day is over, and purchases that arrive by then count. Each cart comes once,
    however often its message is delivered.
    """
    events = decode_messages(messages.withWatermark("kafka_ts", lateness), schemas.SHOP_EVENT, ("kafka_ts",))
    known = F.col("uid").isNotNull() & F.col("timestamp").isNotNull()
    moves = events.where(known & ((F.col("event_type") == "buy") | ((F.col("event_type") == "cart") & F.col("item_id").isNotNull())))
    share = F.pmod(F.xxhash64("uid"), F.lit(STATE_GROUPS)).alias("share")
    return moves.select(*CART_MOVES, "kafka_ts", share).groupBy("share").applyInPandasWithState(
        _watch_carts, "uid string, item_id string, cart_ts long", CART_STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
