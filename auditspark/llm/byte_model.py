"""Score texts with a context tree over the bytes before each byte.

A byte is eight binary decisions. Each has a tree of contexts: no byte, the
last byte, the last two, and so on up to ``DEPTH`` whole bytes. Every node
estimates its decision by the Krichevsky-Trofimov rule, and context-tree
weighting mixes the estimates of all depths by how well each would have coded
the corpus.

The tree grows with the corpus, so no task holds all of it. Texts are taken in
chunks. Each chunk sends its distinct contexts, with the byte that follows, to
buckets by the last two bytes. A bucket adds up the counts, weighs its part of
the tree and answers every chunk with the log probabilities of its contexts.
Only the nodes of up to two bytes, at most 2**16 contexts, meet on the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditspark.llm.storage import stored
from auditspark.llm.words import _LOWER, mix, text_column, words_of

DEPTH = 5  # a context and the byte after it take 48 bits, which leaves 16 for a text's place
TOP = 2  # bytes of context that choose the bucket
END = 0xFF  # never part of UTF-8; follows and precedes every text
END_WORD = np.uint64(0x5851F42D4C957F2D)
FREQUENT_WORDS = 1_000_000  # words whose counts every task holds; others are joined
FLUSH = 1 << 21
CHUNK_BYTES = 1 << 22
CHUNK_TEXTS = 1 << 16
BUCKET_BYTES = 1 << 26  # bytes of text for each bucket of contexts

_PLACE = np.uint64(16)
_HALF = math.log(0.5)
_CHUNKS = "chunk long, bucket int, contexts binary, texts binary"


def contexts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The bytes before each byte, the last one highest, and the byte itself lowest.

    Texts begin at ``starts`` and end with ``END``.
    """
    found = np.zeros(len(data), np.uint64)
    for back in range(1, DEPTH + 1):
        before = np.full(len(data), END, np.uint8)
        before[back:] = data[:-back]
        for k in range(back):  # bytes of the text before don't count
            at = starts + k
            before[at[at < len(data)]] = END
        found = (found << np.uint64(8)) | before
    return (found << np.uint64(8)) | data


def _texts(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of a megabyte or one text: first row, lower-cased bytes with ends, starts."""
    column = text_column(column)
    low = 0
    while low < len(column):
        high, size = low, 0
        while high < len(column) and (high == low or size < 1 << 20):
            size += len(column[high].as_buffer() or b"") + 1
            high += 1
        parts = [column[k].as_buffer().to_pybytes() for k in range(low, high)]
        data = np.frombuffer(b"\xff".join(parts) + b"\xff", np.uint8)
        yield low, _LOWER[data], np.cumsum([0, *(len(p) + 1 for p in parts[:-1])])
        low = high


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series after six steps up."""
    steps = x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5)
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) - np.log(steps)


@dataclass
class Level:
    """Nodes of one depth: their counts, the weight of their own estimate, and the node above each node below."""

    up: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    share: np.ndarray


def _past(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the estimator gives the decisions it has seen."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - math.log(math.pi)


def _judged(zeros: np.ndarray, ones: np.ndarray, above: np.ndarray) -> np.ndarray:
    """The chance of bit 1; what was never seen is judged as ``above``."""
    return np.where(zeros + ones > 0, (ones + 0.5) / (zeros + ones + 1), above)


def decisions(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The nodes of sorted contexts with their next byte: ids, counts of bit 0 and 1, and each key's eight nodes.

    An id is a context followed by the decision: a one and the bits before it.
    """
    ids, zeros, ones, at, n = [], [], [], np.empty((8, len(keys)), np.int64), 0
    for bit in range(8):
        byte = keys & np.uint64(255)
        node = (keys >> np.uint64(8) << np.uint64(8)) | ((byte | np.uint64(256)) >> np.uint64(8 - bit))
        new = np.ones(len(keys), bool)
        new[1:] = node[1:] != node[:-1]
        at[bit] = np.cumsum(new) - 1
        one = (byte >> np.uint64(7 - bit)) & np.uint64(1)
        ids.append(node[new])
        ones.append(np.bincount(at[bit], counts * one, len(ids[-1])))
        zeros.append(np.bincount(at[bit], counts, len(ids[-1])) - ones[-1])
        at[bit] += n
        n += len(ids[-1])
    return np.concatenate(ids), np.concatenate(zeros), np.concatenate(ones), at


def climb(ids: np.ndarray, zeros: np.ndarray, ones: np.ndarray, weighted: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray, list[Level]]:
    """Weigh ``steps`` levels above the nodes ``ids``: the highest ids, their log probabilities, all levels."""
    levels = []
    for _ in range(steps):
        ids, up = np.unique((ids >> np.uint64(16) << np.uint64(8)) | (ids & np.uint64(255)), return_inverse=True)
        zeros, ones, below = (np.bincount(up, x, len(ids)) for x in (zeros, ones, weighted))
        past = _past(zeros, ones)
        weighted = _HALF + np.logaddexp(past, below)
        levels.append(Level(up, zeros, ones, np.exp(_HALF + past - weighted)))
    return ids, weighted, levels


def descend(levels: list[Level], mixed: np.ndarray, rest: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mix the estimates from the highest level down: mixed so far, weight left, last estimate."""
    for level in reversed(levels):
        last = _judged(level.zeros, level.ones, last)
        mixed, rest = mixed + rest * level.share * last, rest * (1 - level.share)
        mixed, rest, last = mixed[level.up], rest[level.up], last[level.up]
    return mixed, rest, last


def _log_bytes(keys: np.ndarray, counts: np.ndarray, tops: tuple[np.ndarray, ...]) -> np.ndarray:
    """log10 probability of the byte of each key after its context; ``tops`` is what the nodes above give."""
    ids, zeros, ones, at = decisions(keys, counts)
    highest, _, levels = climb(ids, zeros, ones, _past(zeros, ones), DEPTH - TOP)
    known = np.searchsorted(tops[0], highest)
    mixed, rest, last = descend(levels, *(x[known] for x in tops[1:]))
    chance = mixed + rest * _judged(zeros, ones, last)
    logs = np.zeros(len(keys))
    for bit in range(8):
        one = (keys >> np.uint64(7 - bit)) & np.uint64(1) > 0
        logs += np.log10(np.where(one, chance[at[bit]], 1 - chance[at[bit]]))
    return logs.astype(np.float32)


def _packed(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Differences of sorted keys, and counts, byte by byte, which compresses well."""
    both = np.concatenate([np.diff(keys, prepend=np.uint64(0)), counts.astype(np.uint64)])
    return zstandard.compress(np.ascontiguousarray(both.view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def _unpacked(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    both = np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T).view(np.uint64).ravel()
    return np.cumsum(both[: len(both) // 2], dtype=np.uint64), both[len(both) // 2 :]


def _added(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (np.concatenate(x) for x in zip(*held, strict=True))
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts[order], first)


def _sorted_contexts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct contexts of a chunk, where each begins among all, and the text of each occurrence."""
    size = (pc.sum(pc.binary_length(texts)).as_py() or 0) + len(texts)
    found, n = np.empty(size, np.uint64), 0
    for first, data, starts in _texts(texts):
        place = np.repeat(np.arange(first, first + len(starts), dtype=np.uint64), np.diff([*starts, len(data)]))
        found[n : n + len(data)] = (contexts(data, starts) << _PLACE) | place
        n += len(data)
    found.sort()
    places = found.astype(np.uint16)
    found >>= _PLACE
    first = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]]))
    return found[first], first, places


def _buckets_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (mix(keys >> np.uint64(8 * (DEPTH - TOP + 1))) % np.uint64(buckets)).astype(np.int64)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join and cut batches so that each has about ``CHUNK_BYTES`` of text."""
    held, size, n = [], 0, 0
    for batch in batches:
        low = 0
        for k, length in enumerate(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_pylist()):
            size, n = size + length + 1, n + 1
            if size >= CHUNK_BYTES or n == CHUNK_TEXTS:
                yield pa.concat_batches([*held, batch.slice(low, k + 1 - low)])
                held, size, n, low = [], 0, 0, k + 1
        if low < batch.num_rows:
            held.append(batch.slice(low))
    if held:
        yield pa.concat_batches(held)


def _split(texts: DataFrame, buckets: int) -> DataFrame:
    """For each chunk a row with its texts, and for each bucket one with its contexts and their counts.

    Held-out texts send their contexts too, but count as nothing.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in _chunks(batches):
            keys, first, places = _sorted_contexts(batch.column(1))
            learnt = ~batch.column(2).to_numpy(zero_copy_only=False)
            counts = np.add.reduceat(learnt[places], first, dtype=np.int64)
            of = _buckets_of(keys, buckets)
            order = np.argsort(of, kind="stable")
            edges = np.searchsorted(of[order], np.arange(buckets + 1))
            full = np.flatnonzero(np.diff(edges)).tolist()
            sent = [_packed(keys[at], counts[at]) for at in (order[edges[b] : edges[b + 1]] for b in full)]
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                writer.write_batch(batch)
            columns = [[chunk] * (len(full) + 1), [-1, *full], [None, *sent], [sink.getvalue().to_pybytes(), *[None] * len(full)]]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.binary(), pa.binary()), strict=True)], ["chunk", "bucket", "contexts", "texts"])
            chunk += 1

    return stored(texts.mapInArrow(split, _CHUNKS), "text-chunks")


def _count(sent: DataFrame, tasks: int) -> DataFrame:
    """Add up the contexts of each bucket; ``top`` has its nodes of ``TOP`` bytes."""

    def complete(bucket: int, held: list) -> pa.RecordBatch:
        keys, counts = _added(held)
        ids, zeros, ones, _ = decisions(keys, counts)
        highest, weighted, levels = climb(ids, zeros, ones, _past(zeros, ones), DEPTH - TOP)
        top = b"".join(x.tobytes() for x in (highest, levels[-1].zeros, levels[-1].ones, weighted))
        return pa.RecordBatch.from_arrays([pa.array([bucket], pa.int32()), pa.array([_packed(keys, counts)], pa.binary()), pa.array([top], pa.binary())], ["bucket", "contexts", "top"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, n = None, [], 0
        for batch in batches:
            for bucket, data in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if bucket != current and held:
                    yield complete(current, held)
                    held, n = [], 0
                current = bucket
                held.append(_unpacked(data.as_buffer()))
                n += len(held[-1][0])
                if n >= FLUSH:
                    held, n = [_added(held)], 0
        if held:
            yield complete(current, held)

    rows = sent.select("bucket", "contexts").repartition(tasks, "bucket").sortWithinPartitions("bucket")
    return stored(rows.mapInArrow(count, "bucket int, contexts binary, top binary"), "context-tree")


def _tops(counted: DataFrame) -> tuple[np.ndarray, ...]:
    """Weigh the nodes above ``TOP`` bytes: ids of ``TOP`` bytes, and what they get from above."""
    parts = [np.frombuffer(r["top"], np.uint64).reshape(4, -1) for r in counted.select("top").toLocalIterator()]
    tops = np.concatenate([np.zeros((4, 0), np.uint64), *parts], axis=1)
    tops = tops[:, np.argsort(tops[0])]
    ids, (zeros, ones, weighted) = tops[0], (np.ascontiguousarray(x).view(np.float64) for x in tops[1:])
    highest, _, levels = climb(ids, zeros, ones, weighted, TOP)
    start = np.ones(len(highest))
    return ids, *descend(levels, 0 * start, start, start / 2)


def _answers(sent: DataFrame, counted: DataFrame, tasks: int) -> DataFrame:
    """Join the contexts of all chunks to the tree: log probabilities in the order of the contexts."""
    tops = sent.sparkSession.sparkContext.broadcast(_tops(counted))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, logs = np.zeros(0, np.uint64), np.zeros(0, np.float32)
        for batch in batches:
            chunks, buckets, found = [], [], []
            for chunk, bucket, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
                keys, counts = _unpacked(data.as_buffer())
                if chunk < 0:  # the bucket's part of the tree comes first
                    known, logs = keys, _log_bytes(keys, counts, tops.value)
                    continue
                chunks.append(chunk)
                buckets.append(bucket)
                found.append(logs[np.searchsorted(known, keys)].tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(chunks, pa.int64()), pa.array(buckets, pa.int32()), pa.array(found, pa.binary())], ["chunk", "bucket", "data"])

    rows = counted.select(F.lit(-1).cast("long").alias("chunk"), "bucket", "contexts").union(sent.select("chunk", "bucket", "contexts"))
    return rows.repartition(tasks, "bucket").sortWithinPartitions("bucket", "chunk").mapInArrow(answer, "chunk long, bucket int, data binary")


def _scored(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """The texts of each chunk with their log10 probabilities and sizes in bytes."""

    def complete(data: bytes, answers: dict[int, np.ndarray]) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
        batch = pa.ipc.open_stream(data).read_next_batch()
        keys, first, places = _sorted_contexts(batch.column(1))
        of, logs = _buckets_of(keys, buckets), np.empty(len(keys))
        logs[np.argsort(of, kind="stable")] = np.concatenate([answers[b] for b in sorted(answers)])
        each = np.repeat(logs, np.diff([*first, len(places)]))
        return batch, np.bincount(places, each, batch.num_rows), np.bincount(places, minlength=batch.num_rows)

    texts, answers = None, {}
    for batch in batches:
        for bucket, data in zip(batch.column(1).to_pylist(), batch.column(2), strict=True):
            if bucket < 0:
                if texts is not None:
                    yield complete(texts, answers)
                texts, answers = data.as_py(), {}
            else:
                answers[bucket] = np.frombuffer(data.as_py(), np.float32)
    if texts is not None:
        yield complete(texts, answers)


def _is_held_out(doc_id: Column) -> Column:
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5 == 1


def _count_words(texts: DataFrame) -> DataFrame:
    """How often each word of a corpus occurs."""

    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            held.append(np.full(batch.num_rows, END_WORD))
            for words in words_of(batch.column(0), lower=True):
                held.append(words.hashes)
                n += len(words.hashes)
                if n >= FLUSH:
                    yield counted(held)
                    held, n = [], 0
        if held:
            yield counted(held)

    return texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _least_frequent(words: DataFrame, total: int, distinct: int, most: int) -> int:
    """A count that at most ``most`` words exceed; 0 if there are no more words than that."""
    if distinct <= most:
        return 0
    least, held = total // most // 64, 0
    # One size more than fits, so that the loop only ends early if all others are as rare as ``least``.
    for size in words.groupBy("n").agg(F.count("*").alias("words")).where(F.col("n") > least).orderBy(F.desc("n")).limit(most + 1).collect():
        held += size["words"]
        if held > most:
            return size["n"]
    return least


def score_texts(documents: DataFrame) -> DataFrame:
    """Score every text by a model of the documents that are not held out.

    A fifth of the documents, by a checksum of doc_id, is held out. Returns
    doc_id, held_out, n_tokens, n_known, train_tokens, base_score (log10
    probability under single word counts), score (log10 probability of the
    text's bytes under the context tree) and bits_per_byte. A-Z count as a-z;
    null texts are empty, and an empty text is only its end. Rows without an
    id are learnt from. Other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), _is_held_out(F.col("doc_id")).alias("held_out"))
    words = stored(_count_words(texts.where("NOT held_out").select("text")), "word-counts")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES)
    chunks = _split(texts, buckets)
    sent = chunks.where("bucket >= 0")
    answers = _answers(sent, _count(sent, tasks), tasks)
    answered = chunks.where("bucket < 0").select("chunk", "bucket", F.col("texts").alias("data")).union(answers)
    answered = answered.repartition(tasks, "chunk").sortWithinPartitions("chunk", "bucket")
    least = _least_frequent(words, total, distinct, FREQUENT_WORDS)
    frequent = words.where(F.col("n") > least).toArrow()
    order = np.argsort(frequent.column("word").to_numpy())
    known = frequent.column("word").to_numpy()[order], frequent.column("n").to_numpy()[order]
    model = spark.sparkContext.broadcast(known)
    complete = least == 0

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = model.value
        for batch, scores, sizes in _scored(batches, buckets):
            for part in words_of(batch.column(1), lower=True):
                n = len(part.bounds) - 1
                hashes = np.insert(part.hashes, part.bounds[1:], END_WORD).view(np.int64)
                bounds = part.bounds + np.arange(n + 1)
                at = np.minimum(np.searchsorted(words, hashes), max(len(words) - 1, 0))
                found = words[at] == hashes if len(words) else np.zeros(len(hashes), bool)
                n_found = np.where(found, counts[at] if len(words) else 0, 0)
                logs = np.where(found | complete, np.log10(n_found + 0.5), 0)
                rare = ~found & (not complete)
                edges = np.concatenate([[0], np.cumsum(rare)])[bounds].astype(np.int32)
                columns = [
                    batch.column(0).slice(part.first, n),
                    batch.column(2).slice(part.first, n),
                    pa.array(np.diff(bounds)),
                    pa.array(np.add.reduceat(found.astype(np.int64), bounds[:-1])),
                    pa.array(np.add.reduceat(logs, bounds[:-1])),
                    pa.array(scores[part.first : part.first + n]),
                    pa.array(sizes[part.first : part.first + n]),
                    pa.ListArray.from_arrays(pa.array(edges), pa.array(hashes[rare])),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "n_tokens", "n_known", "logs", "score", "n_bytes", "rare"])

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, logs double, score double, n_bytes long, rare array<long>"
    scored = stored(answered.mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id()), "scores")
    rare = scored.select("row", F.explode("rare").alias("word")).join(words.where(F.col("n") <= least), "word", "left")
    rare = rare.groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_logs"), F.count("n").alias("rare_known"))
    each = math.log10(total + 0.5 * (distinct + 1))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) - F.col("n_tokens") * each).alias("base_score"),
        "score",
        (-F.col("score") / math.log10(2) / F.col("n_bytes")).alias("bits_per_byte"),
    )
