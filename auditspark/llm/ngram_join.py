"""Link documents whose sets of word n-grams overlap strongly.

Each set is dealt to cells by the value of its n-grams. Partners differ in few
cells, so they agree in one of their first few, in an order that all sets
share: cells of common n-grams come last, full ones first. Documents whose
smallest cell number is the same, as of most near copies, form a family. Each
family sends on its members' cells once, and families that share a cell meet in
blocks. As most cells hold several n-grams, documents that share only a few
n-grams seldom meet. A short bitmap of each set bounds
how much two sets differ, so only sets that may be partners are read in full.
A block's sets form a prefix tree: sets that start alike share the work of
counting their overlap with another set, and a subtree is left as soon as the
n-grams that remain can't reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditspark.llm.components import connected
from auditspark.llm.groups import grouped, groups_of
from auditspark.llm.storage import small_batches, stored
from auditspark.llm.words import SHORT_SLICE, mix, sequences, windows, words_of
from auditspark.operators.broadcast import bounded_broadcast

NGRAM_WORDS = 5
MIN_PERCENT = 75
# N-grams that a task holds at once; larger blocks are dealt to several tasks.
BLOCK_NGRAMS = 4_000_000

# N-grams that come last: at most a fixed number, so that every task can hold them.
MOST_COMMON = 1 << 18
_LEAST_COMMON = 4
_SLOTS = 1 << 22  # of the table in which n-grams are counted, a multiple of what may be common
_PIECE = 1 << 17  # slots that one task adds up
_LEVEL_BITS = 3
_LENGTH_BITS = 4
_COUNT_BITS = 3
FLUSH = 1 << 20  # n-grams that a task holds while it counts them
FILLED = 1 << 18  # n-grams that a task adds to its table of slots at once
SENT_CELLS = 1 << 20  # numbers of cells that a task sends on at once
HELD_PAIRS = 1 << 21  # pairs of families that a task holds before it sends them on
BUCKET_NGRAMS = 1 << 20  # n-grams of whole documents for each bucket of cells

_DESCRIBED = "doc_id long, size long, key_a long, key_b long, bits binary"


def ngram_sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """The sorted distinct n-grams of every text as numbers, by its place in ``column``.

    N-grams with more letters have smaller numbers. A text with fewer words
    has its whole sequence as its one n-gram.
    """
    for words in words_of(column, lower=True, most=SHORT_SLICE):
        at, hashed = windows(words, size)
        letters = np.concatenate([np.zeros(1, np.int64), np.cumsum(words.ends - words.starts)])
        shortness = (1 << _LENGTH_BITS) - 1 - np.minimum((letters[at + size] - letters[at]) >> 2, (1 << _LENGTH_BITS) - 1)
        numbers = (hashed >> np.uint64(_LENGTH_BITS)) | (shortness.astype(np.uint64) << np.uint64(64 - _LENGTH_BITS))
        edges = np.searchsorted(at, words.bounds)
        counts = np.diff(words.bounds)
        for k in range(len(counts)):
            if counts[k] >= size or not counts[k]:
                yield words.first + k, np.unique(numbers[edges[k] : edges[k + 1]])
            else:
                own = words.hashes[words.bounds[k] : words.bounds[k + 1]]
                yield words.first + k, mix(sequences(own, len(own)) + np.uint64(len(own)))


def common_ngrams(texts: DataFrame, size: int, most: int = MOST_COMMON) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams that most documents share, sorted, and how common each is (1 to 7).

    At most ``most`` n-grams are common. All documents are counted twice: first
    how many n-grams fall into each slot of a table, then, exactly, the
    n-grams in slots that are full enough to hold a common one.
    """
    spark = texts.sparkSession

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, held, n = np.zeros(_SLOTS, np.uint32), [], 0

        def add() -> None:
            slots, times = np.unique(np.concatenate(held), return_counts=True)
            table[slots] += times.astype(np.uint32)

        for batch in batches:
            for _, ngrams in ngram_sets(batch.column(0), size):
                held.append((ngrams & np.uint64(_SLOTS - 1)).astype(np.uint32))
                n += len(ngrams)
                if n >= FILLED:
                    add()
                    held, n = [], 0
        if n:
            add()
        if table.any():
            pieces = table.reshape(-1, _PIECE)
            packed = [zstandard.compress(p.tobytes(), 1) for p in pieces]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(pieces))), pa.array(packed, pa.binary()), pa.array(pieces.sum(axis=1, dtype=np.int64))], ["piece", "counts", "total"])

    filled = stored(texts.select("text").mapInArrow(fill, "piece long, counts binary, total long"), "ngram-slots")
    least = max(_LEAST_COMMON, -(-(filled.agg(F.sum("total")).first()[0] or 0) // most))

    def full(piece: pa.Table) -> pa.Table:
        table = np.zeros(_PIECE, np.int64)
        for counts in piece.column("counts"):
            table += np.frombuffer(zstandard.decompress(counts.as_py()), np.uint32)
        return pa.table({"slot": np.flatnonzero(table >= least) + piece.column("piece")[0].as_py() * _PIECE})

    slots = np.zeros(_SLOTS, bool)
    slots[filled.groupBy("piece").applyInArrow(full, "slot long").toArrow()["slot"].to_numpy()] = True
    wanted = spark.sparkContext.broadcast(slots)

    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        ngrams, times = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(ngrams.view(np.int64)), pa.array(times)], ["ngram", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for _, ngrams in ngram_sets(batch.column(0), size):
                held.append(ngrams[wanted.value[(ngrams & np.uint64(_SLOTS - 1)).astype(np.int64)]])
                n += len(held[-1])
                if n >= FLUSH:
                    yield counted(held)
                    held, n = [], 0
        if n:
            yield counted(held)

    counts = texts.select("text").mapInArrow(count, "ngram long, n long")
    found = counts.groupBy("ngram").agg(F.sum("n").alias("n")).where(F.col("n") >= least).toArrow()
    wanted.destroy()
    ngrams, times = found["ngram"].to_numpy().view(np.uint64), found["n"].to_numpy()
    order = np.argsort(ngrams)
    levels = np.log2(times[order] / least).astype(np.uint8) + np.uint8(1)
    return ngrams[order], np.minimum(levels, np.uint8((1 << _LEVEL_BITS) - 1))


def rare_first(ngrams: np.ndarray, common: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Give n-grams numbers that sort common ones last."""
    names, levels = common
    level = np.zeros(len(ngrams), np.uint64)
    if len(names):
        at = np.minimum(np.searchsorted(names, ngrams), len(names) - 1)
        level = np.where(names[at] == ngrams, levels[at], level).astype(np.uint64)
    return np.sort((ngrams >> np.uint64(_LEVEL_BITS)) | (level << np.uint64(64 - _LEVEL_BITS)))


def first_cells(ngrams: np.ndarray, percent: int) -> np.ndarray:
    """Numbers of a set's first cells; two sets that link have one in common.

    ``ngrams`` come from ``rare_first``. Sets that differ by d n-grams differ
    in at most d cells, so the first cell in which they agree is among the
    first d + 1 of both. The number of cells depends on the size of the
    smaller set, by powers of two: a set takes part with its own size and
    with those of smaller partners.
    """
    n, numbers = len(ngrams), []
    own = n.bit_length()
    for bits in range(own, 0, -1):
        largest = (1 << bits) - 1
        if 100 * largest < percent * n:
            break
        partner = 100 * n // percent if bits == own else largest
        differ = (n + partner) * (100 - percent) // (100 + percent)
        cells = 1 + 3 * largest * (100 - percent) // (2 * percent)
        cell = (((ngrams & np.uint64(0xFFFFFFFF)) * np.uint64(cells)) >> np.uint64(32)).astype(np.uint16 if cells <= 1 << 16 else np.uint32)
        order = np.argsort(cell, kind="stable")
        cell, held = cell[order], ngrams[order]
        starts = np.flatnonzero(np.concatenate([np.ones(1, bool), cell[1:] != cell[:-1]]))
        most = (1 << _COUNT_BITS) - 1
        fewness = (most - np.minimum(np.diff(np.append(starts, n)), most)).astype(np.uint64)
        # The first n-gram of a cell is its rarest.
        level = held[starts] >> np.uint64(64 - _LEVEL_BITS)
        shortness = (held[starts] >> np.uint64(64 - _LEVEL_BITS - _LENGTH_BITS)) & np.uint64((1 << _LENGTH_BITS) - 1)
        found = np.sort(_ordered(level, fewness, shortness, mix(np.add.reduceat(mix(held), starts) + np.uint64(bits))))
        if len(found) <= differ:
            # Empty cells count as well, after all others.
            empty = np.setdiff1d(np.arange(cells, dtype=np.uint64), cell)
            last = np.full(len(empty), most, np.uint64)
            found = np.append(found, np.sort(_ordered(last, last, last, mix(empty * np.uint64(64) + np.uint64(bits)))))
        numbers.append(found[: differ + 1])
    return np.concatenate(numbers)


def _ordered(level: np.ndarray, fewness: np.ndarray, shortness: np.ndarray, hashed: np.ndarray) -> np.ndarray:
    """Cell numbers that sort by level, fewness and shortness."""
    rank = (((level << np.uint64(_COUNT_BITS)) | fewness) << np.uint64(_LENGTH_BITS)) | shortness
    used = _LEVEL_BITS + _COUNT_BITS + _LENGTH_BITS
    return (rank << np.uint64(64 - used)) | (hashed >> np.uint64(used))


def bitmap(ngrams: np.ndarray) -> np.ndarray:
    """A bit for each of at least ``len(ngrams)`` cells: whether its number of n-grams is odd.

    Two sets differ by no fewer n-grams than their bitmaps by bits.
    """
    cells = 1 << max(6, (len(ngrams) - 1).bit_length())
    odd = np.bincount((ngrams & np.uint64(cells - 1)).astype(np.int64), minlength=cells) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.uint64)


def _halved(bits: np.ndarray) -> np.ndarray:
    """The bitmap of the same set with half as many cells."""
    if len(bits) > 1:
        return bits[: len(bits) // 2] ^ bits[len(bits) // 2 :]
    return bits


def possible_groups(ids: np.ndarray, sizes: np.ndarray, bits: list[np.ndarray], percent: int) -> Iterator[tuple[np.ndarray, int]]:
    """Groups of ids, each with its smallest, such that any two sets that link are in one group."""
    lengths = np.array([len(b) for b in bits])
    for length in np.unique(lengths):
        # Partners have bitmaps of equal length, or one is twice as long.
        left = np.flatnonzero((lengths == length) | (lengths == 2 * length))
        left = left[np.argsort(ids[left], kind="stable")]
        cells = np.stack([bits[k] if lengths[k] == length else _halved(bits[k]) for k in left.tolist()])
        while len(left) > 1:
            group, todo = [left[0]], [(cells[0], sizes[left[0]])]
            left, cells = left[1:], cells[1:]
            while todo and len(left):
                own, size = todo.pop()
                differ = np.bitwise_count(cells ^ own).sum(axis=1, dtype=np.int64)
                both = size + sizes[left]
                near = ((100 + percent) * differ <= (100 - percent) * both) & (100 * np.minimum(size, sizes[left]) >= percent * np.maximum(size, sizes[left]))
                if near.any():
                    group.extend(left[near].tolist())
                    todo.extend(zip(cells[near], sizes[left[near]], strict=True))
                    left, cells = left[~near], cells[~near]
            if len(group) > 1:
                yield ids[group], int(ids[group[0]])


@dataclass
class Node:
    """A run of n-grams that the sets ``low`` to ``high`` share at this depth."""

    low: int
    high: int
    ngrams: np.ndarray
    least_size: int
    longest_rest: int
    children: list[Node] = field(default_factory=list)
    ending: int = 0


def prefix_tree(sets: list[np.ndarray], sizes: np.ndarray) -> Node:
    """The tree of ``sets``, which are in lexicographic order."""
    lengths = np.array([len(s) for s in sets])

    def node(low: int, high: int, depth: int) -> tuple[Node, int]:
        a, b = sets[low][depth:], sets[high - 1][depth:]
        n = min(len(a), len(b))
        differ = np.flatnonzero(a[:n] != b[:n])
        shared = int(differ[0]) if len(differ) else n
        return Node(low, high, a[:shared], int(sizes[low:high].min()), int(lengths[low:high].max()) - depth - shared), depth + shared

    root, depth = node(0, len(sets), 0)
    stack = [(root, depth)]
    while stack:
        parent, depth = stack.pop()
        low = parent.low
        while low < parent.high and lengths[low] == depth:
            low += 1
        parent.ending = low - parent.low
        while low < parent.high:
            high = low + 1
            while high < parent.high and sets[high][depth] == sets[low][depth]:
                high += 1
            child, below = node(low, high, depth)
            parent.children.append(child)
            stack.append((child, below))
            low = high
    return root


def linked_sets(ids: np.ndarray, sizes: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The smallest id that each set reaches over links among ``sets``.

    Subtrees that are already joined to the set
    at hand are passed over, so links are sought only where they still matter.
    """
    order = sorted(range(len(sets)), key=lambda k: sets[k].astype(">u8").tobytes())
    ids, sizes, sets = ids[order], sizes[order], [sets[k] for k in order]
    tree, group = prefix_tree(sets, sizes), np.arange(len(sets))
    for k in np.argsort(ids, kind="stable").tolist():
        own, size = sets[k], int(sizes[k])
        if (group == group[k]).all():
            break
        stack = [(tree, 0, 0)]
        while stack:
            node, overlap, at = stack.pop()
            if (group[node.low : node.high] == group[k]).all():
                continue
            if len(node.ngrams):
                places = np.searchsorted(own[at:], node.ngrams) + at
                overlap += int((own[np.minimum(places, len(own) - 1)] == node.ngrams).sum())
                at = int(np.searchsorted(own, node.ngrams[-1], side="right"))
            reach = overlap + min(len(own) - at, node.longest_rest)
            if (100 + percent) * reach < percent * (size + node.least_size):
                continue
            for other in range(node.low, node.low + node.ending):
                if group[other] != group[k] and (100 + percent) * overlap >= percent * (size + int(sizes[other])):
                    group[group == group[other]] = group[k]
            stack.extend((child, overlap, at) for child in node.children)
    least = np.full(len(sets), np.iinfo(np.int64).max)
    np.minimum.at(least, group, ids)
    reached = np.empty(len(sets), np.int64)
    reached[order] = least[group]
    return reached


def link_similar(documents: DataFrame, size: int = NGRAM_WORDS, percent: int = MIN_PERCENT, block: int = BLOCK_NGRAMS) -> DataFrame:
    """Return doc_id, n_shingles and component_id for every row.

    Two documents link when their sets of lower-cased ``size``-word n-grams
    share at least ``percent`` of their union; component_id is the smallest
    doc_id reachable over links. Null and empty texts have no n-grams and link
    with nothing; rows without an id get no component. Rows that share an id
    are treated as one document wherever they link. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    with small_batches(documents.sparkSession):
        described = stored(_described(texts, size), "described")
        named = texts.where("doc_id IS NOT NULL")
        blocks = _blocks(named, described.agg(F.sum("size")).first()[0] or 0, size, percent)
    # Documents with equal sets are linked; one of them stands for all.
    keys = ["key_a", "key_b", "size"]
    known = described.where("size > 0 AND doc_id IS NOT NULL")
    distinct = stored(known.groupBy(*keys).agg(F.min("doc_id").alias("set_id")), "distinct-sets")
    single = known.select("doc_id", *keys, "bits").join(distinct, keys).where("doc_id = set_id").select("set_id", "size", "bits")

    members = _possible_partners(blocks, single, percent)
    wanted = distinct.join(members.select("set_id").distinct(), "set_id")
    read = texts.join(bounded_broadcast(wanted.select("set_id", "size", "key_a")), texts.doc_id == F.col("set_id"))
    sets = stored(read.select("set_id", "size", "key_a", "text"), "texts")

    sized = members.join(distinct.select("set_id", "size"), "set_id")
    parts = sized.groupBy("leader").agg(F.ceil(F.sum("size") / block).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("set_id"), F.col("parts"))
    dealt = members.join(parts, "leader")
    # Every part of a large block has the leader, so most parts link up at once.
    everywhere = F.when(F.col("set_id") == F.col("leader"), F.sequence(F.lit(0).cast("long"), F.col("parts").cast("long") - 1)).otherwise(F.array(part))
    links = _links_in_blocks(dealt.select("leader", "set_id", F.explode(everywhere).alias("part")), sets, size, percent)
    component = connected(links)

    split = stored(dealt.where("parts > 1"), "large-blocks")
    if not split.isEmpty():
        links = links.union(_links_across_parts(split, part, component, sets, size, percent))
        component = connected(links)

    of_set = distinct.join(component, distinct.set_id == component.node, "left").select("key_a", "key_b", "size", F.coalesce("component", "set_id").alias("component"))
    return described.select("doc_id", *keys).join(of_set, keys, "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.least("component", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def _keys(ngrams: np.ndarray) -> list[int]:
    """Two numbers that tell different sets apart."""
    return [int(mix(ngrams ^ np.uint64(salt)).sum(dtype=np.uint64).view(np.int64)) for salt in (1, 2)]


def _described(texts: DataFrame, size: int) -> DataFrame:
    """Size, keys and bitmap of the set of every text."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        for batch in batches:
            rows = [(len(ngrams), *_keys(ngrams), bitmap(ngrams).tobytes()) for _, ngrams in ngram_sets(batch.column(1), size)]
            if rows:
                columns = (pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True))
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "size", "key_a", "key_b", "bits"])

    return texts.mapInArrow(describe, _DESCRIBED)


def family_of(cells: np.ndarray) -> np.uint32:
    """A number that sets share if the same one of their first cells is smallest, in an order of its own."""
    return np.uint32(mix(cells).min() >> np.uint64(32))


def _packed(*columns: np.ndarray) -> bytes:
    """The first column, which is sorted, as differences, which compress well."""
    return zstandard.compress(b"".join(c.tobytes() for c in (np.diff(columns[0], prepend=columns[0].dtype.type(0)), *columns[1:])), 1)


def _unpacked(parts: list[bytes], kinds: tuple[type, type]) -> list[np.ndarray]:
    """Both columns of all ``parts``."""
    first, second = (np.dtype(k) for k in kinds)
    parts = [zstandard.decompress(p) for p in parts]
    sizes = [len(p) // (first.itemsize + second.itemsize) for p in parts]
    return [
        np.concatenate([np.cumsum(np.frombuffer(p, first, n), dtype=first) for p, n in zip(parts, sizes, strict=True)]),
        np.concatenate([np.frombuffer(p, second, n, n * first.itemsize) for p, n in zip(parts, sizes, strict=True)]),
    ]


def _met(cells: np.ndarray, families: np.ndarray) -> pa.Table:
    """Families that share a cell, each with the smallest of them."""
    order = np.argsort(cells)
    cells, families = cells[order], families[order]
    starts = np.flatnonzero(np.concatenate([np.ones(min(1, len(cells)), bool), cells[1:] != cells[:-1]]))
    if not len(starts):
        return pa.table({"leader": pa.array([], pa.int64()), "family": pa.array([], pa.int64())})
    times = np.diff(np.append(starts, len(cells)))
    least = np.minimum.reduceat(families, starts)
    shared = np.repeat(least < np.maximum.reduceat(families, starts), times)
    return pa.table({"leader": np.repeat(least, times)[shared].astype(np.int64), "family": families[shared].astype(np.int64)})


def family_meetings(texts: DataFrame, total: int, size: int, percent: int) -> DataFrame:
    """Families and their members: family, and either doc_id or the leader of a block that the family is in.

    ``total`` is the number of n-grams of all sets.
    """
    buckets = 1 + total // BUCKET_NGRAMS
    common = texts.sparkSession.sparkContext.broadcast(common_ngrams(texts, size))

    def dealt(held: list[np.ndarray], ids: list[int]) -> pa.RecordBatch:
        members = np.array([family_of(c) for c in held], np.uint32)
        cells, families = np.concatenate(held), np.repeat(members, [len(c) for c in held])
        # Inside a bucket, 32 other bits tell cells apart; a mistake only makes two families meet in vain.
        place = (((cells & np.uint64((1 << 22) - 1)) % np.uint64(buckets)) << np.uint64(32)) | ((cells >> np.uint64(22)) & np.uint64(0xFFFFFFFF))
        order = np.lexsort((families, place))
        place, families = place[order], families[order]
        new = np.concatenate([np.ones(1, bool), (place[1:] != place[:-1]) | (families[1:] != families[:-1])])
        place, families = place[new], families[new]
        edges = np.searchsorted(place, np.arange(buckets + 1, dtype=np.uint64) << np.uint64(32))
        home = (members % np.uint32(buckets)).astype(np.int64)
        order = np.lexsort((ids, home))
        home, members, ids = home[order], members[order], np.array(ids, np.int64)[order]
        own = np.searchsorted(home, np.arange(buckets + 1))
        full = np.flatnonzero(np.diff(edges) + np.diff(own))
        packed = [_packed(place[edges[k] : edges[k + 1]].astype(np.uint32), families[edges[k] : edges[k + 1]]) for k in full]
        known = [_packed(ids[own[k] : own[k + 1]], members[own[k] : own[k + 1]]) for k in full]
        return pa.RecordBatch.from_arrays([pa.array(full.astype(np.int32)), pa.array(packed, pa.binary()), pa.array(known, pa.binary())], ["bucket", "cells", "members"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, ids, n = [], [], 0
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for k, ngrams in ngram_sets(batch.column(1), size):
                if not len(ngrams):
                    continue
                held.append(first_cells(rare_first(ngrams, common.value), percent))
                ids.append(doc_ids[k])
                n += len(held[-1])
                if n >= SENT_CELLS:
                    yield dealt(held, ids)
                    held, ids, n = [], [], 0
        if n:
            yield dealt(held, ids)

    def meet_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Families of near copies meet in many buckets; a task sends them on once.
        def sent(pairs: pa.Table) -> list[pa.RecordBatch]:
            return pairs.append_column("doc_id", pa.nulls(pairs.num_rows, pa.int64())).select(["family", "leader", "doc_id"]).to_batches()

        known = _met(np.zeros(0, np.uint32), np.zeros(0, np.uint32))
        for bucket in groups_of(batches, ("bucket",), least=1):
            ids, members = _unpacked(bucket.column("members").to_pylist(), (np.int64, np.uint32))
            yield pa.RecordBatch.from_arrays([pa.array(members.astype(np.int64)), pa.nulls(len(ids), pa.int64()), pa.array(ids)], ["family", "leader", "doc_id"])
            names, times = np.unique(members, return_counts=True)
            inside = pa.array(names[times > 1].astype(np.int64))
            met = _met(*_unpacked(bucket.column("cells").to_pylist(), (np.uint32, np.uint32)))
            known = pa.concat_tables([known, met, pa.table({"leader": inside, "family": inside})]).group_by(["leader", "family"]).aggregate([])
            if known.num_rows >= HELD_PAIRS:
                yield from sent(known)
                known = known.slice(0, 0)
        yield from sent(known)

    packed = texts.mapInArrow(deal, "bucket int, cells binary, members binary")
    found = stored(grouped(packed, "bucket").mapInArrow(meet_all, "family long, leader long, doc_id long").distinct(), "families")
    common.destroy()
    return found


def _blocks(texts: DataFrame, total: int, size: int, percent: int) -> DataFrame:
    """Documents of families that meet: leader (a number for each block), set_id."""
    found = family_meetings(texts, total, size, percent)
    members = found.where("doc_id IS NOT NULL").select("family", F.col("doc_id").alias("set_id"))
    return stored(found.where("leader IS NOT NULL").select("family", "leader").join(members, "family").select("leader", "set_id").distinct(), "blocks")


def _possible_partners(blocks: DataFrame, single: DataFrame, percent: int) -> DataFrame:
    """Split blocks into groups outside of which no set has a partner; sets without any leave, and so do copies."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in groups_of(batches, ("leader",)):
            bits = [np.frombuffer(b, np.uint64) for b in block.column("bits").to_pylist()]
            for ids, leader in possible_groups(block.column("set_id").to_numpy(), block.column("size").to_numpy(), bits, percent):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), leader)), pa.array(ids)], ["leader", "set_id"])

    rows = blocks.join(single, "set_id")
    return stored(grouped(rows, "leader").mapInArrow(split, "leader long, set_id long").distinct(), "groups")


def _links_in_blocks(members: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """Join the sets of each (leader, part): links from each set to the smallest it reaches."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in groups_of(batches, ("leader", "part")):
            keys = block.column("key_a").to_pylist()
            # Rows that share an id may differ; only the text that stands for its copies counts.
            found = [(k, ngrams) for k, ngrams in ngram_sets(block.column("text"), size) if _keys(ngrams)[0] == keys[k]]
            at = [k for k, _ in found]
            ids, sizes = block.column("set_id").to_numpy()[at], block.column("size").to_numpy()[at]
            reached = linked_sets(ids, sizes, [ngrams for _, ngrams in found], percent)
            yield pa.RecordBatch.from_arrays([pa.array(ids[reached != ids]), pa.array(reached[reached != ids])], ["a", "b"])

    rows = members.join(sets, "set_id")
    return stored(grouped(rows, "leader", "part").mapInArrow(join, "a long, b long"), "set-links")


def _links_across_parts(split: DataFrame, part, component: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """Compare what large blocks have left unlinked to their leader with all their parts."""
    label = component.withColumnRenamed("component", "own")
    leads = component.select(F.col("node").alias("leader"), F.col("component").alias("led"))
    known = split.join(label, split.set_id == label.node, "left").join(leads, "leader", "left")
    apart = known.where(F.coalesce("own", "set_id") != F.coalesce("led", "leader")).select("leader", "set_id", "parts", part.alias("row"))
    rows = apart.select("leader", "row").distinct()
    # A pair of parts (row, column) makes one group; numbers fit a long.
    pair = F.col("row") * F.col("parts") + F.col("column")
    columns = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts").cast("long") - 1)).alias("column")
    left = apart.select("leader", "set_id", "parts", "row", columns).select("leader", "set_id", pair.alias("part"))
    right = split.withColumn("column", part).join(rows, "leader").select("leader", "set_id", pair.alias("part"))
    return _links_in_blocks(left.union(right).distinct(), sets, size, percent)
