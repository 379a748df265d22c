"""Walk through the groups of sorted Arrow batches inside a task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def grouped(df: DataFrame, *keys: str) -> DataFrame:
    """Bring rows of equal ``keys`` (longs) together, in order, for ``groups_of``."""
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, *keys).sortWithinPartitions(*keys)


def groups_of(batches: Iterator[pa.RecordBatch], keys: Sequence[str], least: int = 2) -> Iterator[pa.Table]:
    """Yield each group of at least ``least`` rows; only one group is held at a time."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        new = np.zeros(batch.num_rows, bool)
        for column in columns:
            new[1:] |= column[1:] != column[:-1]
        first, end = tuple(c[0] for c in columns), tuple(c[-1] for c in columns)
        edges = [*np.flatnonzero(new).tolist(), batch.num_rows]
        if held and first != last:
            yield from _complete(held, least)
            held = []
        held.append(batch.slice(0, edges[0]))
        for low, high in zip(edges, edges[1:], strict=False):
            yield from _complete(held, least)
            held = [batch.slice(low, high - low)]
        last = end
    yield from _complete(held, least)


def _complete(held: list[pa.RecordBatch], least: int) -> Iterator[pa.Table]:
    if sum(b.num_rows for b in held) >= least:
        yield pa.Table.from_batches(held)
