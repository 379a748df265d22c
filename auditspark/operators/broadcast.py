"""Broadcast joins behind a size check.

A dimension is broadcast only after its row count has been checked against a
bound; above the bound the join stays a shuffle join, where adaptive query
execution can still switch strategy or split skewed partitions at run time.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables (companies, rules, statuses, profiles) hold hundreds to a
# few thousand rows; a million narrow rows is still a cheap broadcast.
DEFAULT_MAX_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows.

    The check counts the rows; each task sends one number. Above the bound
    the frame is returned unchanged and the join is planned as a shuffle join.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def persisted(df: DataFrame) -> DataFrame:
    """Persist a small frame computed from big data, for several consumers.

    Used for per-table summaries that are both reported and joined back: the
    size check and the joins then reuse the computed rows instead of
    recomputing the aggregation behind them. Lost blocks are recomputed
    from lineage.
    """
    return df.persist(StorageLevel.MEMORY_AND_DISK)
