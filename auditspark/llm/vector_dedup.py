"""Link nearly equal embeddings by quantised random projections.

Unit vectors at a small angle are also close in Euclidean distance. A table
adds several random projections of a vector, each cut into equal steps, to
one key; close vectors get equal keys in at least one of several tables with
near certainty. Vectors with equal keys are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditspark.llm.components import connected
from auditspark.llm.groups import grouped, groups_of
from auditspark.llm.repeats import may_repeat, sketch_repeats
from auditspark.llm.storage import stored
from auditspark.llm.words import mix

MIN_COSINE = 0.98
# At a cosine of 0.98 a table matches with probability 0.41, so all 16 tables
# miss 2 pairs in 10,000; unrelated vectors match with probability 0.0005.
TABLES = 16
PROJECTIONS = 8
STEP = 1.5
BLOCK_VECTORS = 4096

_KEYED = "key long, table int, set_id long, copies long, keys binary, vector binary"


def hash_keys(vectors: np.ndarray, tables: int = TABLES, projections: int = PROJECTIONS, step: float = STEP) -> np.ndarray:
    """One key for each unit vector (row) and table (column)."""
    dims = vectors.shape[1]
    random = np.random.default_rng(dims)
    directions, shifts = random.standard_normal((dims, tables * projections)), random.uniform(0, step, tables * projections)
    steps = np.floor((vectors @ directions + shifts) / step).astype(np.int64).view(np.uint64).reshape(len(vectors), tables, projections)
    keys = np.tile(np.arange(tables, dtype=np.uint64), (len(vectors), 1))
    for k in range(projections):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + steps[:, :, k])
    return keys


def _unit(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Unit vectors of each length: their places and values in double precision."""
    sizes = vectors.value_lengths().to_numpy()
    values, starts = vectors.flatten().to_numpy().astype(np.float64), np.cumsum(sizes) - sizes
    for dims in np.unique(sizes):
        at = np.flatnonzero(sizes == dims)
        rows = values[starts[at][:, None] + np.arange(dims)]
        rows /= np.abs(rows).max(axis=1, keepdims=True)
        yield at, rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _compare(block: pa.Table, same_part: bool, min_cosine: float) -> pa.RecordBatch:
    """Links that this table is the first to show: how many, and the smallest id reached."""
    ids, copies, table = (block.column(c).to_numpy() for c in ("set_id", "copies", "table"))
    part = block.column("part").to_numpy()
    vectors = np.stack([np.frombuffer(v) for v in block.column("vector").to_pylist()])
    keys = np.stack([np.frombuffer(k, np.uint64) for k in block.column("keys").to_pylist()])
    links, reached = np.zeros(len(ids), np.int64), ids.copy()
    pairs = []
    for low in range(0, len(ids), 512):
        a, b = np.nonzero(vectors[low : low + 512] @ vectors.T >= min_cosine)
        a += low
        keep = (a < b) & (same_part | (part[a] != part[b]))
        a, b = a[keep], b[keep]
        earlier = (keys[a, : table[0]] == keys[b, : table[0]]).any(axis=1)
        np.add.at(links, a[~earlier], copies[b[~earlier]])
        np.add.at(links, b[~earlier], copies[a[~earlier]])
        pairs.append((a, b))
    a, b = (np.concatenate(x) for x in zip(*pairs, strict=True))
    while (reached[a] != reached[b]).any():
        least = np.minimum(reached[a], reached[b])
        np.minimum.at(reached, a, least)
        np.minimum.at(reached, b, least)
    found = (links > 0) | (reached != ids)
    return pa.RecordBatch.from_arrays([pa.array(x[found]) for x in (ids, links, reached)], ["set_id", "links", "reached"])


def link_vectors(embeddings: DataFrame, min_cosine: float = MIN_COSINE, block: int = BLOCK_VECTORS) -> DataFrame:
    """Return vec_id, n_links, component_id and kept for every row.

    Vectors link when their labels are equal and their cosine is at least
    ``min_cosine``. ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest vec_id reachable, and ``kept`` marks one
    vector of each component. Vectors that are null, empty or zero, hold a
    null, NaN or infinite component, or have no label or id link with nothing.
    Other columns are ignored.
    """
    vector = F.col("embedding").cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.when(sound & F.col("vec_id").isNotNull() & F.col("label").isNotNull(), F.struct(vector.alias("embedding"), "label")).alias("own"),
    )
    rows = rows.select("vec_id", "own", F.xxhash64("own").alias("key_a"), F.xxhash64(F.lit(1), "own").alias("key_b"))
    # Equal vectors are compared once; the number of copies counts as links.
    sets = stored(
        rows.where("own IS NOT NULL").groupBy("key_a", "key_b").agg(F.min("vec_id").alias("set_id"), F.count("*").alias("copies"), F.first("own").alias("own")).select("*", F.col("own.embedding"), F.xxhash64("own.label").alias("label")).drop("own"),
        "vectors",
    )
    compared = sets.select("set_id", "copies", "embedding", "label")

    def keyed(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        labels = batch.column(3).to_numpy().view(np.uint64)
        for at, vectors in _unit(batch.column(2)):
            yield at, vectors, mix(hash_keys(vectors) + labels[at][:, None] + np.uint64(vectors.shape[1]))

    often = sketch_repeats(compared, lambda batch: (keys.ravel() for _, _, keys in keyed(batch)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, copies = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for at, vectors, keys in keyed(batch):
                row, table = np.nonzero(may_repeat(often.value, keys.ravel()).reshape(keys.shape))
                columns = (keys[row, table].view(np.int64), table.astype(np.int32), ids[at[row]], copies[at[row]])
                packed = ([x[k].tobytes() for k in row] for x in (keys, vectors))
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), *(pa.array(p, pa.binary()) for p in packed)], ["key", "table", "set_id", "copies", "keys", "vector"])

    dealt = stored(compared.mapInArrow(deal, _KEYED), "vector-keys")
    # A key with more vectors than a block is compared part by part.
    large = dealt.groupBy("key").count().where(F.col("count") > block).select("key", F.ceil(F.col("count") / block).cast("long").alias("parts"))
    split = dealt.join(large, "key", "left").withColumn("parts", F.coalesce("parts", F.lit(1).cast("long"))).withColumn("part", F.pmod(F.xxhash64("set_id"), "parts"))
    split = split.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    split = split.withColumn("pair", F.least("part", "other") * F.col("parts") + F.greatest("part", "other")).withColumn("alone", F.col("pair") % (F.col("parts") + 1) == 0)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups_of(batches, ("key", "pair")):
            yield _compare(group, group.column("alone")[0].as_py(), min_cosine)

    found = stored(grouped(split.drop("parts", "other"), "key", "pair").mapInArrow(compare, "set_id long, links long, reached long"), "vector-links")
    component = connected(found.select(F.col("set_id").alias("a"), F.col("reached").alias("b")))
    links = found.groupBy("set_id").agg(F.sum("links").alias("links"))
    known = sets.select("key_a", "key_b", "set_id", "copies").join(links, "set_id", "left").join(component, F.col("set_id") == F.col("node"), "left")
    known = known.select("key_a", "key_b", "copies", "links", F.coalesce("component", "set_id").alias("component_id"))
    component_id = F.coalesce("component_id", "vec_id")
    return rows.drop("own").join(known, ["key_a", "key_b"], "left").select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).cast("long").alias("n_links"),
        component_id.alias("component_id"),
        (F.col("vec_id") == component_id).alias("kept"),
    )
