"""A count-min sketch of a whole corpus that tells which hashes may repeat.

Every task sketches the hashes it meets, the sketches are added up cell by
cell, and a hash whose cells all count two or more may occur twice. Counts
are never too low, so no repeated hash is missed; the sketch has a fixed
size, so on larger inputs it only lets more single hashes through.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS = 2
CELL_BITS = 28  # two rows of 2**28 cells: 64 MB once merged to one bit a cell
BLOCK_BITS = 20
FLUSH = 1 << 22  # hashes that a task gathers before it sends their cells on

_PART_SCHEMA = "block int, cells binary, often binary"
_MERGED_SCHEMA = "block int, often binary"


def _cells(hashes: np.ndarray, row: int) -> np.ndarray:
    # Each half of a hash gives one cell; taking halves makes no copies of 64-bit values.
    return np.ascontiguousarray(hashes, "<u8").view("<u4")[row::2] & np.uint32((1 << CELL_BITS) - 1)


def _pack(cells: np.ndarray) -> bytes:
    return zstandard.compress(np.diff(cells, prepend=np.uint32(0)).astype(np.uint32).tobytes(), 1)


def _unpack(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.decompress(data), np.uint32), dtype=np.uint32)


def _sketched(hashes: np.ndarray) -> pa.RecordBatch:
    """Cells touched by ``hashes``, and those touched more than once, by block."""
    blocks, cells, often = [], [], []
    for row in range(ROWS):
        touched = _cells(hashes, row)
        touched.sort()
        new = np.ones(len(touched), bool)
        new[1:] = touched[1:] != touched[:-1]
        once, again = touched[new], np.unique(touched[~new])
        edges = np.arange(0, (1 << CELL_BITS) + 1, 1 << BLOCK_BITS)
        at, again_at = np.searchsorted(once, edges), np.searchsorted(again, edges)
        for k in np.flatnonzero(np.diff(at)):
            low = np.uint32(k << BLOCK_BITS)
            blocks.append((row << (CELL_BITS - BLOCK_BITS)) + int(k))
            cells.append(_pack(once[at[k] : at[k + 1]] - low))
            often.append(_pack(again[again_at[k] : again_at[k + 1]] - low))
    return pa.RecordBatch.from_arrays([pa.array(blocks, pa.int32()), pa.array(cells, pa.binary()), pa.array(often, pa.binary())], ["block", "cells", "often"])


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the sketches of one block after another; the input is sorted by block."""

    def finished() -> pa.RecordBatch:
        bits = zstandard.compress(np.packbits(counts >= 2, bitorder="little").tobytes(), 1)
        return pa.RecordBatch.from_arrays([pa.array([current], pa.int32()), pa.array([bits], pa.binary())], ["block", "often"])

    current, counts = None, np.zeros(0, np.uint8)
    for batch in batches:
        for block, cells, often in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if block != current:
                if current is not None:
                    yield finished()
                current, counts = block, np.zeros(1 << BLOCK_BITS, np.uint8)
            at = _unpack(cells)
            counts[at] = np.minimum(counts[at] + 1, 2)
            counts[_unpack(often)] = 2
    if current is not None:
        yield finished()


def sketch_repeats(df: DataFrame, hashes_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], flush: int = FLUSH) -> Broadcast:
    """Sketch the hashes that ``hashes_of`` yields for the batches of ``df``; a task holds ``flush`` of them.

    The broadcast value has one bit a cell, 64 MB whatever the input's size.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One array for all hashes, so that they are never held twice.
        held, n = np.empty(flush, np.uint64), 0
        for batch in batches:
            for hashes in hashes_of(batch):
                while len(hashes):
                    new = hashes[: flush - n]
                    held[n : n + len(new)] = new
                    n, hashes = n + len(new), hashes[len(new) :]
                    if n == flush:
                        yield _sketched(held)
                        n = 0
        if n:
            yield _sketched(held[:n])

    spark = df.sparkSession
    tasks = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    merged = (
        df.mapInArrow(sketch, _PART_SCHEMA)
        .repartition(min(tasks, ROWS << (CELL_BITS - BLOCK_BITS)), "block")
        .sortWithinPartitions("block")
        .mapInArrow(_merged, _MERGED_SCHEMA)
    )
    bits = np.zeros((ROWS << CELL_BITS) >> 3, np.uint8)
    size = (1 << BLOCK_BITS) >> 3
    for block, often in merged.select("block", F.col("often")).collect():
        bits[block * size : (block + 1) * size] = np.frombuffer(zstandard.decompress(bytes(often)), np.uint8)
    return spark.sparkContext.broadcast(bits)


def may_repeat(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """True where all cells of a hash count two or more."""
    found = np.ones(len(hashes), bool)
    for row in range(ROWS):
        cell = _cells(hashes, row).astype(np.int64) + (row << CELL_BITS)
        found &= ((bits[cell >> 3] >> (cell & 7).astype(np.uint8)) & 1).astype(bool)
    return found
