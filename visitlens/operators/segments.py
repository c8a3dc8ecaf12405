"""Segments of web users with alike interests: spherical k-means over their visits to top domains.

A profile holds a user's visit counts per domain of the vocabulary, scaled to length 1. Counts are first
divided by what they have in common, so users with equal profiles are one profile here and share their
segment. Each round assigns all profiles to the closest centre and adds them up there; only the centres,
a number for each segment and domain, come to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SETTLED = 0.001  # share of users that may still change their segment in the last round
MOST_ROUNDS = 200
FIRST_CANDIDATES = 1000  # profiles among which the first centres are sought, far from each other

CENTRES = "segment int, position int, weight double"


def profiles(visits: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``uid``, ``positions`` and ``counts`` of all users, both empty without a visit to the vocabulary."""
    known = visits.select("uid", "domain").join(F.broadcast(vocabulary.select("domain", "position")), "domain", "left")
    counted = known.groupBy("uid", "position").agg(F.count("*").alias("n"))
    entry = F.when(F.col("position").isNotNull(), F.struct("position", "n"))
    users = counted.groupBy("uid").agg(F.array_sort(F.collect_list(entry)).alias("e"))
    return users.select("uid", F.col("e.position").alias("positions"), _reduced(F.col("e.n")).alias("counts"))


@F.pandas_udf(T.ArrayType(T.LongType()))
def _reduced(counts: pd.Series) -> pd.Series:
    return counts.map(lambda n: n // np.gcd.reduce(n) if len(n) else n)


def _closeness(rows: pd.DataFrame, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Products of profiles and centres, and the profiles' entries: row, position and weight."""
    owner = np.repeat(np.arange(len(rows)), rows["positions"].map(len))
    position, count = (np.concatenate([np.zeros(0), *rows[c]]) for c in ("positions", "counts"))
    position = position.astype(int)
    weight = count / np.sqrt(np.bincount(owner, count**2, len(rows)))[owner]
    close = np.stack([np.bincount(owner, weight * c[position], len(rows)) for c in centres], axis=1)
    return close, owner, position, weight


def assign(users: DataFrame, centres: np.ndarray) -> DataFrame:
    """``uid`` and ``segment`` (from 1, the closest; the first of equally close ones), null without a profile."""

    @F.pandas_udf("int")
    def closest(positions: pd.Series, counts: pd.Series) -> pd.Series:
        close = _closeness(pd.DataFrame({"positions": positions, "counts": counts}), centres)[0]
        return pd.Series(close.argmax(axis=1) + 1)

    found = closest("positions", "counts") if len(centres) else F.lit(None).cast("int")
    return users.select("uid", F.when(F.size("positions") > 0, found).alias("segment"))


def _first_centres(distinct: DataFrame, k: int, size: int) -> np.ndarray:
    """Up to ``k`` profiles, each as far as possible from those before it."""
    rows = distinct.orderBy(F.xxhash64("positions", "counts"), "positions", "counts").limit(FIRST_CANDIDATES).toPandas()
    dense = np.zeros((len(rows), size))
    _, owner, position, weight = _closeness(rows, np.zeros((1, size)))
    dense[owner, position] = weight
    chosen = [0] if len(dense) else []
    while chosen and len(chosen) < min(k, len(dense)):
        nearest = (dense @ dense[chosen].T).max(axis=1)
        nearest[chosen] = np.inf
        chosen.append(int(nearest.argmin()))
    return dense[chosen]


def learn_segments(users: DataFrame, size: int, k: int = 8) -> np.ndarray:
    """The segments' centres, a row each; fewer than ``k`` only if there are fewer different profiles.

    A segment that loses all its users starts again at the profile furthest from its own centre.
    """
    distinct = users.where(F.size("positions") > 0).groupBy("positions", "counts").agg(F.count("*").alias("users")).checkpoint()
    centres = _first_centres(distinct, k, size)
    before = np.zeros_like(centres)
    for _ in range(MOST_ROUNDS if len(centres) else 0):

        def add_up(frames: Iterator[pd.DataFrame], old=before, new=centres) -> Iterator[pd.DataFrame]:
            for rows in frames:
                close, owner, position, weight = _closeness(rows, new)
                segment, users = close.argmax(axis=1), rows["users"].to_numpy()
                moved = segment != _closeness(rows, old)[0].argmax(axis=1)
                sums = np.bincount(segment[owner] * size + position, weight * users[owner], len(new) * size)
                at = np.flatnonzero(sums)
                yield pd.DataFrame({"segment": at // size, "position": at % size, "weight": sums[at]})
                yield pd.DataFrame({"segment": [-1, -2], "position": 0, "weight": [float(users[moved].sum()), float(users.sum())]})

        sums = distinct.mapInPandas(add_up, CENTRES).groupBy("segment", "position").agg(F.sum("weight").alias("weight")).toPandas()
        totals = sums[sums["segment"] < 0].set_index("segment")["weight"]
        sums = sums[sums["segment"] >= 0]
        following = np.zeros_like(centres)
        following[sums["segment"], sums["position"]] = sums["weight"]
        length = np.sqrt((following**2).sum(axis=1))
        empty = np.flatnonzero(length == 0)
        if not len(empty) and totals[-1] <= SETTLED * totals[-2]:
            break
        following[length > 0] /= length[length > 0, None]
        if len(empty):
            following[empty[0]] = _furthest(distinct, centres)
        before, centres = centres, following
    return centres


def _furthest(distinct: DataFrame, centres: np.ndarray) -> np.ndarray:
    """The profile least close to its closest centre."""

    @F.pandas_udf("double")
    def closest(positions: pd.Series, counts: pd.Series) -> pd.Series:
        return pd.Series(_closeness(pd.DataFrame({"positions": positions, "counts": counts}), centres)[0].max(axis=1))

    row = distinct.orderBy(closest("positions", "counts"), "positions", "counts").limit(1).toPandas()
    _, _, position, weight = _closeness(row, centres)
    out = np.zeros(centres.shape[1])
    out[position] = weight
    return out
