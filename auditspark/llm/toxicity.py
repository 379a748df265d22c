"""Tell toxic from ordinary texts by how well two dictionaries compress their words.

One zstandard dictionary holds strings that recur in toxic texts and hardly
anywhere else, the other the strings that ordinary texts repeat most. A word,
with the blanks around it, is the window that both compress. How many bytes
each of them saves puts the word into a cell; labelled texts that made neither
dictionary tell how much oftener toxic texts have a word of that cell. The
strongest word decides a text's score, at thresholds calibrated on the same
texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditspark.llm.words import Words, words_of

MIN_SCORE = 0.3
SAMPLE_TOXIC = 3000  # labelled documents that the model learns from, at most
SAMPLE_ORDINARY = 6000
DICTIONARY_BYTES = 4096
RUN_BYTES = 5  # length of the strings whose frequencies are compared
MIN_RATIO = 20  # how much oftener toxic texts have a string of their dictionary

# Follows every window and ends both dictionaries. zstandard looks for no match
# in the last bytes of its input, and stores a very short input as it is.
_TAIL = bytes(range(1, 17))
_SAVED, _LENGTHS = 16, 21
_CELLS = _LENGTHS * _SAVED * _SAVED
_STEP = 0.5  # width of the steps in which scores are calibrated
_STEPS = 24
_MEMORY = 1 << 20  # words whose cells a task remembers
_WORD = re.compile(rb" ?[^ \t-\r]{3,}")


@dataclass
class ToxicityModel:
    """Both dictionaries, the weight of each cell and the score of each step."""

    toxic: bytes
    ordinary: bytes
    weights: np.ndarray
    scores: np.ndarray


class Windows:
    """Compresses words with both dictionaries; answers are remembered by hash."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        settings = zstandard.ZstdCompressionParameters(
            window_log=12, hash_log=13, chain_log=13, min_match=4, strategy=zstandard.STRATEGY_DFAST, write_content_size=0, write_checksum=0, write_dict_id=0
        )
        dictionaries = (zstandard.ZstdCompressionDict(d + b" " + _TAIL, dict_type=zstandard.DICT_TYPE_RAWCONTENT) for d in (toxic, ordinary))
        self.compressors = [zstandard.ZstdCompressor(dict_data=d, compression_params=settings) for d in dictionaries]
        self.names, self.cells = np.zeros(_MEMORY, np.uint64), np.zeros(_MEMORY, np.int32)

    def cells_of(self, words: Words) -> np.ndarray:
        """The cell of every word."""
        place = (words.hashes & np.uint64(_MEMORY - 1)).astype(np.int64)
        found = self.cells[place]
        new = np.flatnonzero(self.names[place] != words.hashes)
        if len(new):
            names, first, back = np.unique(words.hashes[new], return_index=True, return_inverse=True)
            cells = self._compress(words, new[first])
            found[new] = cells[back]
            self.names[place[new[first]]], self.cells[place[new[first]]] = names, cells
        return found

    def _compress(self, words: Words, which: np.ndarray) -> np.ndarray:
        sizes = words.ends[which] - words.starts[which]
        framed = sizes + 2 + len(_TAIL)
        starts = np.cumsum(framed) - framed
        data = np.full(framed.sum(), 32, np.uint8)
        data[(starts + sizes + 2)[:, None] + np.arange(len(_TAIL))] = np.frombuffer(_TAIL, np.uint8)
        inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        data[np.repeat(starts + 1, sizes) + inside] = words.data[np.repeat(words.starts[which], sizes) + inside]
        segments = zstandard.BufferWithSegments(data.tobytes(), np.stack([starts, framed], 1).astype("<u8").tobytes())
        cell = np.minimum(sizes, _LENGTHS - 1)
        for compressor in self.compressors:
            packed = compressor.multi_compress_to_buffer(segments, threads=1)
            saved = framed - np.fromiter((len(packed[k]) for k in range(len(packed))), np.int64, len(which))
            cell = cell * _SAVED + np.clip(saved, 0, _SAVED - 1)
        return cell.astype(np.int32)


def _strings(text: bytes) -> np.ndarray:
    """Every run of ``RUN_BYTES`` bytes, as a number."""
    data = np.frombuffer(text, np.uint8).astype(np.uint64)
    runs = np.zeros(max(0, len(data) - RUN_BYTES + 1), np.uint64)
    for k in range(RUN_BYTES if len(runs) else 0):
        runs = (runs << np.uint64(8)) | data[k : len(runs) + k]
    return runs


def _held_by(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each string and how many texts have it."""
    return np.unique(np.concatenate([np.zeros(0, np.uint64), *(np.unique(_strings(t)) for t in texts)]), return_counts=True)


def _joined(counts: Counter, least: int, size: int) -> bytes:
    """Strings that save most, the best at the end, where references are shortest."""
    kept = b""
    for string, n in sorted(counts.items(), key=lambda item: (-item[1] * (len(item[0]) - 3), item[0])):
        if n >= least and len(string) > 3 and string not in kept and len(kept) + len(string) <= size:
            kept = string + kept
    return kept


def train_dictionaries(toxic: list[bytes], ordinary: list[bytes], size: int = DICTIONARY_BYTES) -> tuple[bytes, bytes]:
    """A dictionary of toxic and one of ordinary texts, all in lower case."""
    strings, held = _held_by(toxic)
    others, held_there = _held_by(ordinary)
    if not len(strings):
        return b"", b""
    there = np.zeros(len(strings))
    if len(others):
        at = np.minimum(np.searchsorted(others, strings), len(others) - 1)
        there = np.where(others[at] == strings, held_there[at], 0)
    ratio = (held / len(toxic)) / ((there + 0.5) / (len(ordinary) + 0.5))
    least = max(2, len(toxic) // 300)
    marks = strings[(ratio >= MIN_RATIO) & (held >= max(2, len(toxic) // 100))]
    counts: Counter = Counter()
    for text in toxic if len(marks) else []:
        text = b" " + text
        runs = _strings(text)
        change = np.zeros(len(text) + 1, np.int64)
        found = np.flatnonzero(marks[np.minimum(np.searchsorted(marks, runs), len(marks) - 1)] == runs)
        change[found] += 1
        np.subtract.at(change, found + RUN_BYTES, 1)
        edges = np.flatnonzero(np.diff(np.concatenate([[False], np.cumsum(change) > 0])))
        counts.update({word for low, high in edges.reshape(-1, 2).tolist() for word in _WORD.findall(text[low:high])})
    special = _joined(counts, least, size)
    common: Counter = Counter()
    for text in ordinary:
        common.update(set(_WORD.findall(text)))
    return special, _joined(common, least, max(len(special), 256))


def learn_model(toxic: list[str], ordinary: list[str], share: float) -> ToxicityModel:
    """Train dictionaries on all texts; ``share`` is the part of a corpus that is toxic.

    Cells and scores are weighed on either half of the texts with dictionaries
    that come from the other half.
    """
    lowered = [[t.encode().lower() for t in texts] for texts in (toxic, ordinary)]
    halves = [(Windows(*train_dictionaries(*(t[1 - k :: 2] for t in lowered))), [pa.array(t[k::2], pa.string()) for t in (toxic, ordinary)]) for k in (0, 1)]
    sizes = np.array([[len(toxic)], [len(ordinary)]])
    held = np.zeros((2, _CELLS))
    for windows, sides in halves:
        for side, texts in enumerate(sides):
            for words in words_of(texts, lower=True):
                pairs = np.unique(words.text_of_word() * _CELLS + windows.cells_of(words))
                held[side] += np.bincount(pairs % _CELLS, minlength=_CELLS)
    # What neither side has says nothing.
    held = held / sizes + 0.5 / sizes.min()
    weights = np.log(held[0] / held[1])
    steps = np.zeros((2, _STEPS))
    for windows, sides in halves:
        for side, texts in enumerate(sides):
            for found in _steps(weights, windows, texts):
                steps[side] += np.bincount(found, minlength=_STEPS)
    odds = _rising(*(steps / sizes + 0.05 / sizes.min())) * share / (1 - share)
    return ToxicityModel(*train_dictionaries(*lowered), weights, odds / (1 + odds))


def _rising(toxic: np.ndarray, ordinary: np.ndarray) -> np.ndarray:
    """Ratio at each step; steps that would make it fall are pooled with those before."""
    pools: list[list[float]] = []
    for a, b in zip(toxic.tolist(), ordinary.tolist(), strict=True):
        pools.append([a, b, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [x + y for x, y in zip(pools[-1], last, strict=True)]
    return np.repeat([a / b for a, b, _ in pools], [n for _, _, n in pools])


def _steps(weights: np.ndarray, windows: Windows, texts: pa.Array) -> Iterator[np.ndarray]:
    """The step of each text's strongest word, slice by slice; 0 without words."""
    for words in words_of(texts, lower=True):
        sizes = np.diff(words.bounds)
        strongest = np.zeros(len(sizes))
        if len(words.hashes):
            strongest[sizes > 0] = np.maximum.reduceat(weights[windows.cells_of(words)], words.bounds[:-1][sizes > 0])
        yield np.clip(strongest / _STEP, 0, _STEPS - 1).astype(np.int64)


def learn_toxicity(documents: DataFrame, labels: DataFrame, toxic: int = SAMPLE_TOXIC, ordinary: int = SAMPLE_ORDINARY) -> ToxicityModel | None:
    """Learn from labelled documents, at most ``toxic`` and ``ordinary`` of each kind.

    ``labels`` has doc_id and toxic (1 or 0); rows without either are left
    out, and a document with several labels is toxic if one says so. Returns
    None unless both kinds occur at least twice.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    order = F.xxhash64("doc_id")
    parts = [known.where(side).orderBy(order).limit(most) for side, most in (("toxic", toxic), ("NOT toxic", ordinary))]
    n, n_toxic = known.agg(F.count("*"), F.count(F.when(F.col("toxic"), 1))).first()
    chosen = F.broadcast(parts[0].union(parts[1]))  # at most ``toxic + ordinary`` ids
    texts = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).join(chosen, "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides: dict[bool, list[str]] = {True: [], False: []}
        for batch in batches:
            for side, text in zip(*(batch.column(c).to_pylist() for c in ("toxic", "text")), strict=True):
                sides[side].append(text)
        if min(map(len, sides.values())) < 2:
            return
        model = learn_model(sides[True], sides[False], n_toxic / n)
        yield pa.RecordBatch.from_arrays(
            [pa.array([x], pa.binary()) for x in (model.toxic, model.ordinary, model.weights.tobytes(), model.scores.tobytes())], ["toxic", "ordinary", "weights", "scores"]
        )

    learnt = texts.repartition(1).sortWithinPartitions(order).mapInArrow(learn, "toxic binary, ordinary binary, weights binary, scores binary").collect()
    if not learnt:
        return None
    toxic_part, ordinary_part, weights, scores = map(bytes, learnt[0])
    return ToxicityModel(toxic_part, ordinary_part, np.frombuffer(weights), np.frombuffer(scores))


def score_toxicity(documents: DataFrame, model: ToxicityModel | None, min_score: float = MIN_SCORE) -> DataFrame:
    """Return doc_id, score (0 to 1, higher: likelier toxic) and predicted (1 or 0).

    Every word of every text counts. Null and empty texts get the score of
    texts without toxic words; without a model every score is 0. Other columns
    are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    if model is None:
        return texts.select("doc_id", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(model.toxic, model.ordinary)
        for batch in batches:
            scores = [model.scores[steps] for steps in _steps(model.weights, windows, batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate([np.zeros(0), *scores]))], ["doc_id", "score"])

    return texts.mapInArrow(score, "doc_id long, score double").withColumn("predicted", (F.col("score") >= min_score).cast("int"))
