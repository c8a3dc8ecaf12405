"""Plan-shape helpers shared by the operators: checked broadcasts, per-group top-k and dense rows from sparse ones."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Dimension tables up to this many rows are shipped to every task instead of shuffled
# (a million short keys stay within a few tens of megabytes per executor).
DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for a broadcast join only when it has at most ``max_rows`` rows.

    The row count is checked with a bounded scan (``limit(max_rows + 1)``), so the
    check stops early on a large input; beyond the bound the frame is returned
    unchanged and the join shuffles both sides, with adaptive skew splitting.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    spread: int = 32,
    spread_cols: Sequence[str] | None = None,
) -> DataFrame:
    """The first ``k`` rows of every group under a total ``order``, ranked 1..k.

    Runs in two stages so that one very large group never sorts in a single task:
    rows are first spread over ``spread`` sub-groups by a hash of ``spread_cols`` and
    each sub-group keeps its own top ``k``; the final ranking then sorts at most
    ``spread * k`` candidates per group. The result is exact because every row of the
    global top ``k`` is also in the top ``k`` of its sub-group.
    """
    salt_src = [F.col(c) for c in (spread_cols or df.columns)]
    salted = df.withColumn("_spread", F.pmod(F.xxhash64(*salt_src), F.lit(spread)))
    first = Window.partitionBy(*group_cols, "_spread").orderBy(*order)
    candidates = (
        salted.withColumn("_sub_rank", F.row_number().over(first))
        .where(F.col("_sub_rank") <= k)
        .drop("_sub_rank", "_spread")
    )
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return candidates.withColumn(rank_col, F.row_number().over(final)).where(
        F.col(rank_col) <= k
    )


def relevance(a: Column, n: Column, total_a: Column) -> Column:
    """Relevance of a key to an audience: ``a * a / (n * A)`` as a double.

    ``a`` counts audience events on the key, ``n`` all events on it and ``A`` all
    audience events; the value lies in (0, 1] whenever ``a > 0``.
    """
    a_d = a.cast("double")
    return (a_d * a_d) / (n.cast("double") * total_a.cast("double"))


def slices(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of at most ``rows`` rows, one at least."""
    rows = max(1, rows)
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def dense_rows(positions: pa.ListArray, counts: pa.ListArray, size: int) -> np.ndarray:
    """One row of ``size`` numbers for each pair of lists: the counts at their positions, zeros elsewhere."""
    dense = np.zeros((len(positions), size), np.int64)
    row = np.repeat(np.arange(len(positions)), np.diff(positions.offsets.to_numpy()))
    dense[row, positions.flatten().to_numpy()] = counts.flatten().to_numpy()
    return dense
