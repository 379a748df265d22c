"""A hash tree over a table, with a proof for every row.

The rows of each source are the leaves of a tree of their own, in order of
their ids; the trees' roots, in order of source, are the leaves of a last one,
whose root stands for the whole table. Three neighbours at a time are hashed
into their parent until one is left. With its proof (the hashes beside its way
up) any row can be checked against the root alone.

Rows are never sorted. Each task marks the ids it meets in bitmaps of 2**15
ids, which merge by source; counts of marked ids, over ever wider ranges, then
tell how many ids lie before each bitmap, and the bits below an id how many
lie before it there. Leaves go straight to their slots in blocks of 3**7
leaves, and each pass over the blocks takes seven levels off the trees.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditspark.llm.storage import stored

BRANCHES = 3
LEVELS = 7
BLOCK = BRANCHES**LEVELS
BITMAP_BITS = 15
# A range of the directory covers this many bits of an id more than the one before.
RANGE_BITS = 17

_NODE = "tree long, slot long, size long, leaf string"


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row's values, each with its length in bytes, so that no two rows read alike."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def fold(leaf: Column, way: Column) -> Column:
    """The root that a leaf leads to along ``way``."""
    return F.aggregate(F.filter(F.split(way, " "), lambda part: part != ""), leaf, lambda below, part: F.sha2(F.replace(part, F.lit("*"), below), 256))


def proof(way: Column) -> Column:
    """The hashes beside the way up, joined from the leaf to the root."""
    return F.translate(way, "* ", "")


def _number_sources(sources: DataFrame) -> DataFrame:
    """Number distinct sources in order of their bytes, null first."""
    placed = stored(sources.repartitionByRange("source").sortWithinPartitions("source").withColumn("at", F.monotonically_increasing_id()), "sources")
    # The upper bits of ``at`` name the partition, the lower ones the row in it.
    part = F.shiftright("at", 33)
    before = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n")).select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return placed.join(F.broadcast(before), part == F.col("part")).select("source", (F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1)).alias("tree"))


def _ranked(rows: DataFrame) -> DataFrame:
    """Add ``slot``, how many distinct numbers of the tree come before ``number``, and ``size``, how many it has.

    Numbers marked ``shared`` come after all others.
    """
    group = ["tree", "shared"]
    position = F.col("number").bitwiseAND((1 << BITMAP_BITS) - 1)
    rows = rows.withColumn("range0", F.shiftright("number", BITMAP_BITS))
    marked = F.bitmap_construct_agg(position).alias("bitmap")
    bitmaps = stored(rows.groupBy(*group, "range0").agg(marked).withColumn("n", F.bitmap_count("bitmap")), "bitmaps")

    # Count by ever wider ranges, then hand down what comes before each range.
    counts = [bitmaps.select(*group, "range0", "n")]
    for level in (1, 2):
        counts.append(counts[-1].groupBy(*group, F.shiftright(f"range{level - 1}", RANGE_BITS).alias(f"range{level}")).agg(F.sum("n").alias("n")))
    of_tree = [F.sum("n").alias("size"), F.sum(F.when(F.col("shared"), 0).otherwise(F.col("n"))).alias("own")]
    sizes = counts[-1].groupBy("tree").agg(*of_tree)
    starts = counts[-1].select(*group).distinct().join(sizes, "tree")
    starts = starts.select(*group, F.lit(0).cast("long").alias("range3"), F.when(F.col("shared"), F.col("own")).otherwise(0).alias("start"), "size")
    for level in (2, 1, 0):
        wider = F.lit(0).cast("long") if level == 2 else F.shiftright(f"range{level}", RANGE_BITS)
        inside = counts[level].withColumn(f"range{level + 1}", wider)
        # At most 2**RANGE_BITS rows, whatever the ids.
        until = F.sum("n").over(Window.partitionBy(*group, f"range{level + 1}").orderBy(f"range{level}"))
        inside = inside.withColumn("before", until - F.col("n")).join(starts, [*group, f"range{level + 1}"])
        starts = inside.select(*group, f"range{level}", (F.col("start") + F.col("before")).alias("start"), "size")

    index = stored(bitmaps.drop("n").join(starts, [*group, "range0"]), "ranks")
    byte = F.shiftright(position, 3).cast("int")
    partial = F.conv(F.hex(F.substring("bitmap", byte + 1, F.lit(1))), 16, 10).cast("int")
    lower = F.call_function("shiftleft", F.lit(1), position.bitwiseAND(7).cast("int")) - 1
    below = F.bitmap_count(F.substring("bitmap", F.lit(1), byte)) + F.bit_count(partial.bitwiseAND(lower))
    return rows.join(index, [*group, "range0"]).withColumn("slot", F.col("start") + below).drop("range0", "bitmap", "start")


def _levels(digests: list[str], size: int) -> list[list[str]]:
    """A block's hashes level by level: up to its tree's root, or as far as a block goes."""
    levels = [digests]
    while len(levels) <= LEVELS and size > 1:
        below = levels[-1]
        levels.append([hashlib.sha256("".join(below[k : k + BRANCHES]).encode()).hexdigest() for k in range(0, len(below), BRANCHES)])
        size = -(-size // BRANCHES)
    return levels


def _block_levels(nodes: pa.Table) -> tuple[list[int], list[list[str]]]:
    """The slot in the block of each row, and the block's hashes level by level."""
    slots = [slot % BLOCK for slot in nodes["slot"].to_pylist()]
    digests = [""] * (max(slots) + 1)
    for slot, digest in zip(slots, nodes["leaf"].to_pylist(), strict=True):
        digests[slot] = digest
    return slots, _levels(digests, nodes["size"][0].as_py())


def _parent(nodes: pa.Table) -> pa.Table:
    tree, block, size = (nodes[c][0].as_py() for c in ("tree", "block", "size"))
    values = [tree, block, -(-size // BLOCK), _block_levels(nodes)[1][-1][0]]
    return pa.table([pa.array([v]) for v in values], ["tree", "slot", "size", "leaf"])


def _ways(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """Continue the way up from the block's top to each of its rows."""
    slots, levels = _block_levels(nodes)
    ways = [above["way"][0].as_py()]
    for level in reversed(levels[:-1]):
        runs = [k - k % BRANCHES for k in range(len(level))]
        ways = ["".join([*level[run:k], "*", *level[k + 1 : run + BRANCHES], " ", ways[k // BRANCHES]]) for k, run in enumerate(runs)]
    added = pa.array([ways[s] for s in slots], pa.string()), pa.array([above["subroot"][0].as_py()] * len(slots), pa.string())
    return nodes.drop_columns(["block"]).append_column("way", added[0]).append_column("subroot", added[1])


def _in_blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("slot") / BLOCK))


def _grow(nodes: DataFrame) -> list[DataFrame]:
    """The nodes left after each pass over the blocks of all trees, at last only roots."""
    passes = [nodes]
    while (passes[-1].agg(F.max("size")).first()[0] or 1) > 1:
        last = passes[-1].select("tree", "slot", "size", "leaf")
        parents = _in_blocks(last.where("size > 1")).groupBy("tree", "block").applyInArrow(_parent, _NODE)
        passes.append(stored(parents.union(last.where("size = 1").distinct()), "parents"))
    return passes


def _descend(passes: list[DataFrame], ways: DataFrame) -> DataFrame:
    """Continue the ``ways`` that start at the trees' roots down to the rows of the first pass."""
    for nodes in reversed(passes):
        schema = T.StructType(nodes.schema.fields).add("way", "string").add("subroot", "string")
        above = ways.select("tree", F.col("slot").alias("block"), "way", "subroot")
        ways = _in_blocks(nodes).groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(_ways, schema)
    return ways


def prove_rows(rows: DataFrame) -> DataFrame:
    """Add ``subroot``, ``root`` and ``way`` to rows with doc_id, source and leaf.

    ``subroot`` is the root of the row's source, ``root`` that of the table.
    ``way`` leads from the leaf to the root: one part a level, with ``*`` in
    the place of the row's own hash. A leaf should cover its whole row: rows
    with the same id, source and leaf count as copies and share a leaf. Rows
    without an id, and different rows that share one in a source, follow the
    source's other rows in order of their leaves. Other columns are kept,
    except those named like a new one.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "way")]
    rows = stored(rows.select(F.struct(*kept).alias("row"), F.col("doc_id").cast("long").alias("id"), F.col("source").cast("string").alias("source"), "leaf"), "leaves")
    sources = stored(_number_sources(rows.select("source").distinct()), "trees")
    copies = rows.groupBy("row", "id", "source", "leaf").agg(F.count("*").alias("copies"))
    named = sources.select(F.col("source").alias("name"), "tree")
    merged = stored(copies.join(named, F.col("source").eqNullSafe(F.col("name"))).drop("name", "source"), "merged")

    unclear = merged.groupBy("tree", "id").agg(F.count_distinct("leaf").alias("n")).where("n > 1 OR id IS NULL")
    unclear = stored(unclear.select(F.col("tree").alias("other_tree"), F.col("id").alias("other_id")), "unclear-ids")
    same = (F.col("tree") == F.col("other_tree")) & F.col("id").eqNullSafe(F.col("other_id"))
    by_leaf = merged.join(unclear, same, "left_semi").select("*", F.lit(True).alias("shared"), F.conv(F.substring("leaf", 1, 15), 16, 10).cast("long").alias("number"))
    by_id = merged.join(unclear, same, "left_anti").select("*", F.lit(False).alias("shared"), F.col("id").alias("number"))
    leaves = stored(_ranked(by_id.union(by_leaf)).select("tree", "slot", "size", "leaf", "row", "copies"), "slots")

    passes = _grow(leaves)
    subroots = passes[-1].select("tree", "leaf").distinct()
    tops = _grow(stored(subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("slot"), F.lit(sources.count()).cast("long").alias("size"), "leaf"), "subroots"))
    root = tops[-1].select("leaf").first()
    ways = _descend(tops, tops[-1].select("tree", "slot", F.lit("").alias("way"), F.lit("").alias("subroot")))
    ways = _descend(passes, ways.select(F.col("slot").alias("tree"), F.lit(0).cast("long").alias("slot"), "way", F.col("leaf").alias("subroot")))
    every = F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))
    return ways.withColumn("copy", every).select("row.*", "subroot", F.lit(root and root[0]).cast("string").alias("root"), "way")
