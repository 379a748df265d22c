"""Remove word sequences that an earlier document already has.

A window is a number of consecutive words of one document. A word goes if
any window covering it also starts in a document with a smaller id; windows
are judged on the input, not on what is left. Two passes read the texts. The
first sketches how often windows occur. The second sends on only windows that
may repeat, which are then grouped exactly. Before sending, each task settles
the repeats among its own documents, so a passage that most documents share
is sent once by a task and not once by a document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditspark.llm.repeats import may_repeat, sketch_repeats
from auditspark.llm.storage import small_batches, stored
from auditspark.llm.words import SHORT_SLICE, Words, mix, windows, words_of

WINDOW_WORDS = 13
# Windows a task holds before it settles and sends them.
FLUSH = 1 << 19
# Bytes of text for each bucket of windows; even if all repeat, a task can hold a bucket.
BUCKET_BYTES = 1 << 24

# One window that may repeat: 96 bits of its hash, its document, 24 bits of
# the document's text (to tell apart rows that share an id) and its place.
_WINDOW = np.dtype([("high", "u8"), ("low", "u4"), ("doc_id", "i8"), ("version", "i4"), ("place", "i4")])
_SENT = "bucket int, windows binary"


def _versions(words: Words) -> np.ndarray:
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words.hashes + np.uint64(1)))])
    return (mix(sums[words.bounds[1:]] - sums[words.bounds[:-1]]) >> np.uint64(40)).astype(np.int32)


def _settle(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split windows into those of the first document of each sequence and later ones."""
    found = found[np.lexsort((found["doc_id"], found["low"], found["high"]))]
    new = np.ones(len(found), bool)
    new[1:] = (found["high"][1:] != found["high"][:-1]) | (found["low"][1:] != found["low"][:-1])
    first = found["doc_id"][np.flatnonzero(new)][np.cumsum(new) - 1] if len(found) else found["doc_id"]
    return found[found["doc_id"] == first], found[found["doc_id"] > first]


def _by_document(later: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
    """Group the places of repeated windows by document and text version."""
    later = later[np.lexsort((later["place"], later["version"], later["doc_id"]))]
    edges = np.flatnonzero((np.diff(later["doc_id"]) != 0) | (np.diff(later["version"]) != 0)) + 1
    places = later["place"].astype(np.int32)
    for low, high in zip([0, *edges.tolist()], [*edges.tolist(), len(later)], strict=True):
        if high > low:
            yield int(later["doc_id"][low]), int(later["version"][low]), places[low:high].tobytes()


def _packed(found: np.ndarray) -> bytes:
    """Column by column, with documents and places as differences, which compress well."""
    columns = [found["high"], found["low"], *(np.diff(found[c], prepend=found[c].dtype.type(0)) for c in ("doc_id", "version", "place"))]
    return zstandard.compress(b"".join(np.ascontiguousarray(c).tobytes() for c in columns), 1)


def _unpacked(data: bytes) -> np.ndarray:
    data = zstandard.decompress(data)
    found, at = np.empty(len(data) // _WINDOW.itemsize, _WINDOW), 0
    for name in _WINDOW.names:
        column = np.frombuffer(data, _WINDOW[name], len(found), at)
        at += column.nbytes
        found[name] = column if name in ("high", "low") else np.cumsum(column, dtype=column.dtype)
    return found


def _dealt(found: np.ndarray, bucket: np.ndarray, buckets: int, later: bool) -> pa.RecordBatch:
    """One row for each bucket that has windows; those of later documents get negative buckets."""
    order = np.lexsort((found["place"], found["doc_id"], bucket))
    found, edges = found[order], np.searchsorted(bucket[order], np.arange(buckets + 1))
    full = np.flatnonzero(np.diff(edges))
    packed = [_packed(found[edges[k] : edges[k + 1]]) for k in full.tolist()]
    names = -1 - full if later else full
    return pa.RecordBatch.from_arrays([pa.array(names.astype(np.int32)), pa.array(packed, pa.binary())], ["bucket", "windows"])


def _dealt_later(later: np.ndarray, buckets: int) -> pa.RecordBatch:
    later["high"], later["low"] = 0, 0
    return _dealt(later, later["doc_id"] % buckets, buckets, True)


def remove_repeats(documents: DataFrame, window: int = WINDOW_WORDS, keep_columns: bool = False) -> DataFrame:
    """Return doc_id, n_words, n_removed and kept_text for every row.

    ``kept_text`` holds the kept words joined by one blank. Null texts count
    as empty. Rows without an id keep all their words and remove none of
    others. Rows that share an id are judged each on its own text and do not
    remove words from each other. Other columns are left out, or with
    ``keep_columns`` passed through, except those named like a new one.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = texts.where("doc_id IS NOT NULL")

    def hashes_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for words in words_of(batch.column(1), most=SHORT_SLICE):
            yield windows(words, window)[1]

    spark = documents.sparkSession
    with small_batches(spark):
        often = sketch_repeats(known, hashes_of)
    # As few buckets as the text allows: each may send a row to every other one.
    buckets = 1 + (known.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES

    def sent(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        first, later = _settle(np.concatenate(held))
        yield _dealt(first, (first["high"] % np.uint64(buckets)).astype(np.int64), buckets, False)
        yield _dealt_later(later, buckets)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for words in words_of(batch.column(1), most=SHORT_SLICE):
                at, hashed = windows(words, window)
                repeats = may_repeat(often.value, hashed)
                at, hashed = at[repeats], hashed[repeats]
                text = words.text_of_word()[at]
                found = np.empty(len(at), _WINDOW)
                found["high"], found["low"], found["doc_id"] = hashed, _second_hash(words.hashes, at, window), ids[words.first + text]
                found["version"], found["place"] = _versions(words)[text], at - words.bounds[text]
                held.append(found)
                n += len(found)
                if n >= FLUSH:
                    yield from sent(held)
                    held, n = [], 0
        if n:
            yield from sent(held)

    def settled(key: tuple, table: pa.Table) -> pa.Table:
        if key[0].as_py() < 0:
            return table
        later = _settle(np.concatenate([_unpacked(w) for w in table.column("windows").to_pylist()]))[1]
        return pa.Table.from_batches([_dealt_later(later, buckets)])

    def gathered(table: pa.Table) -> pa.Table:
        rows = list(_by_document(np.concatenate([_unpacked(w) for w in table.column("windows").to_pylist()])))
        columns = list(zip(*rows, strict=True)) or [[]] * 3
        return pa.table({"doc_id": pa.array(columns[0], pa.int64()), "version": pa.array(columns[1], pa.int32()), "places": pa.array(columns[2], pa.binary())})

    repeated = (
        known.mapInArrow(candidates, _SENT)
        .groupBy("bucket")
        .applyInArrow(settled, _SENT)
        .groupBy("bucket")
        .applyInArrow(gathered, "doc_id long, version int, places binary")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("version", "places")).alias("repeats"))
    )

    # Once the repeats are written, nothing needs the sketch any more.
    with small_batches(spark):
        repeated = stored(repeated, "repeats")
    often.destroy()

    new = ["n_words", "n_removed", "kept_text"]
    passed = documents.drop(*new) if keep_columns else documents.select("doc_id", "text")
    # Texts that aren't strings are judged in a column of their own; others are sent once.
    at = passed.columns.index("text") if ("text", "string") in passed.dtypes else None
    judged = F.struct("__repeats", *([F.col("text").cast("string").alias("text")] if at is None else [])).alias("__judged")
    joined = passed.withColumn("__id", F.col("doc_id").cast("long")).join(repeated.select(F.col("doc_id").alias("__id"), F.col("repeats").alias("__repeats")), "__id", "left")
    joined = joined.select(*passed.columns, judged)
    schema = T.StructType(passed.schema.fields).add("n_words", "long").add("n_removed", "long").add("kept_text", "string")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            judged = batch.column(batch.num_columns - 1)
            for first, columns in _cut(judged.field(1) if at is None else batch.column(at), judged.field(0), window):
                kept = [c.slice(first, len(columns[0])) for c in batch.columns[:-1]]
                yield pa.RecordBatch.from_arrays([*kept, *columns], [*batch.schema.names[:-1], *new])

    return joined.mapInArrow(cut, schema)


def _second_hash(hashes: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """32 more bits of the hash of the windows that start at ``at``."""
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        total = total * np.uint64(0xA0761D6478BD642F) + (hashes[at + k] >> np.uint64(7))
    return (mix(total) >> np.uint64(32)).astype(np.uint32)


def _cut(texts: pa.Array, repeats: pa.Array, window: int) -> Iterator[tuple[int, list[pa.Array]]]:
    """Number of words, number removed and kept text, slice by slice with the first row."""
    for words in words_of(texts, most=SHORT_SLICE):
        versions = _versions(words)
        raw, kept_texts, removed = words.data.tobytes(), [], []
        for k in range(len(words.bounds) - 1):
            low, high = words.bounds[k], words.bounds[k + 1]
            found = repeats[words.first + k].as_py() or ()
            own = [np.frombuffer(r["places"], np.int32) for r in found if r["version"] == versions[k]]
            places = np.unique(np.concatenate(own)) if own else np.zeros(0, np.int32)
            change = np.zeros(high - low + 1, np.int64)
            change[places] += 1
            change[places + window] -= 1
            keep = np.flatnonzero(np.cumsum(change)[:-1] == 0) + low
            kept_texts.append(b" ".join([raw[a:b] for a, b in zip(words.starts[keep].tolist(), words.ends[keep].tolist(), strict=True)]).decode())
            removed.append(high - low - len(keep))
        yield words.first, [pa.array(np.diff(words.bounds).astype(np.int64)), pa.array(removed, pa.int64()), pa.array(kept_texts, pa.string())]
