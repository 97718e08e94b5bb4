"""Joining a large input with a small per-group table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows shipped to every task as a broadcast.
BROADCAST_MAX_ROWS = 1_000_000


def join_small_side(
    big: DataFrame, small: DataFrame, on: Sequence[str] | object, how: str = "inner", max_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only after counting it.

    The small side (per-partition or per-group parameters, say) is cached and
    counted first. Under ``max_rows`` it is broadcast, so the large side is
    never shuffled and a hot key (a busy topic partition, a big city) is no
    concern. Above it the join is an ordinary shuffle join, where adaptive
    execution splits skewed partitions.
    """
    small = small.cache()
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
