"""Joins against small tables, broadcast only behind a row-count check."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest small side (rows) shipped to every executor; beyond it a shuffle join runs.
DEFAULT_BROADCAST_ROWS = 2_000_000


def join_small(big: DataFrame, small: DataFrame, on, how: str = "left",
               max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` to a table that is usually small (per pump, per file, per model run).

    The small side is persisted and counted first. When it holds at most
    ``max_rows`` rows it is broadcast, so ``big`` is never shuffled for the join;
    otherwise a regular shuffle join runs and adaptive execution handles skew.
    """
    small = small.persist(StorageLevel.MEMORY_AND_DISK)
    n = small.count()
    side = F.broadcast(small) if n <= max_rows else small
    return big.join(side, on, how)
