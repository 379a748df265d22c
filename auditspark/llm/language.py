"""Tell the language of texts, and of stretches in texts that mix languages.

A word's letters and their neighbours, and the word as a whole, are compared
with those of texts in known languages. Its script rules out languages that
hardly use it. The languages of a text's words are then chosen together
(Viterbi): the best sum of word scores, less a penalty for each change of
language, so that single borrowed words don't count as a change.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditspark.llm.words import mix

UNKNOWN = "und"
# Texts of each language that are learnt from; the rest of a corpus is only scored.
SAMPLE_TEXTS = 4000
# In units of a word's score: about four clear words outweigh a change of language.
CHANGE = 6.0
# A language may label words of a script that has this share of its own words.
MIN_SCRIPT_SHARE = 0.01
_RULED_OUT = -30.0

_FEATURE_BITS = 17
_FEATURES = 1 << _FEATURE_BITS
_SLICE_CHARS = 1 << 20
_STEPS = 64  # words of a text that are labelled one after the other; such stretches are joined afterwards

@dataclass
class LanguageModel:
    """``features`` and ``scripts`` have a column for each of the ``names``."""

    names: list[str]
    features: np.ndarray
    scripts: np.ndarray


@cache
def _scripts() -> tuple[np.ndarray, int]:
    """The script of every code point, 0 if it is no letter or mark, and the number of scripts.

    A letter's name begins with its script, such as ``GREEK SMALL LETTER ALPHA``.
    """
    letters = [c for c in range(0x110000) if unicodedata.category(chr(c))[0] in "LM"]
    names, script = np.unique([unicodedata.name(chr(c), "").split(" ")[0] for c in letters], return_inverse=True)
    table = np.zeros(0x110000, np.int16)
    table[letters] = script + 1
    return table, len(names) + 1


def _words(texts: list[str]) -> Iterator[tuple[np.ndarray, ...]]:
    """For slices of the joined texts: each word's text and length, each letter's features, each word's own feature and script."""
    codes = [np.frombuffer(t.lower().encode("utf-32-le", "surrogatepass"), np.uint32) for t in texts]
    # A zero after each text keeps its words apart from those of the next.
    ends = np.cumsum([len(c) + 1 for c in codes])
    joined = np.concatenate([part for c in codes for part in (c, np.zeros(1, np.uint32))])
    scripts = _scripts()[0][joined]
    gaps = np.flatnonzero(scripts == 0)
    cuts = np.unique(np.append(gaps[np.searchsorted(gaps, np.arange(0, len(joined) - 1, _SLICE_CHARS))] + 1, [0, len(joined)]))
    for low, high in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
        part = joined[low:high].astype(np.uint64)
        solid = scripts[low:high] > 0
        edges = np.flatnonzero(np.diff(np.concatenate([[False], solid, [False]])))
        starts, sizes = edges[::2], edges[1::2] - edges[::2]
        if not len(starts):
            continue
        part *= solid
        padded = np.concatenate([np.zeros(1, np.uint64), part, np.zeros(1, np.uint64)])
        runs = (padded[:-2] << np.uint64(42)) ^ (padded[1:-1] << np.uint64(21)) ^ padded[2:]
        near = (mix(runs[solid]) >> np.uint64(64 - _FEATURE_BITS)).astype(np.int64)
        first = np.cumsum(sizes) - sizes
        within = np.arange(len(near)) - np.repeat(first, sizes)
        whole = np.add.reduceat(mix(part[solid] + (within.astype(np.uint64) << np.uint64(32))), first)
        own = (mix(whole) >> np.uint64(64 - _FEATURE_BITS)).astype(np.int64) + _FEATURES
        yield np.searchsorted(ends, low + starts, side="right"), sizes, near, own, scripts[low + starts].astype(np.int64)


def _slices(column: pa.Array) -> Iterator[list[str | None]]:
    """Consecutive texts of about a slice's length together; only a longer text is more."""
    held, n = [], 0
    for text in column.to_pylist():
        held.append(text)
        n += len(text or "")
        if n >= _SLICE_CHARS:
            yield held
            held, n = [], 0
    if held:
        yield held


def learn_languages(documents: DataFrame, most: int = SAMPLE_TEXTS) -> LanguageModel:
    """Learn from documents (doc_id, text, lang), about ``most`` of each language or all if there are fewer.

    Rows without text or lang are left out. The sample goes by a hash of the
    row, so it doesn't depend on the order of rows.
    """
    known = documents.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    texts = known.groupBy("lang").agg(F.count("*").alias("texts"))
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) * F.col("texts") < most << 20
    sample = known.join(F.broadcast(texts), "lang").where(draw)  # one short row for each language

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(1).dictionary_encode()
            for k, lang in enumerate(langs.dictionary.to_pylist()):
                total = np.zeros(2 * _FEATURES + _scripts()[1], np.int64)
                for texts in _slices(batch.column(0).filter(pa.compute.equal(langs.indices, k))):
                    for _, _, near, own, script in _words(texts):
                        total += np.bincount(np.concatenate([near, own, script + 2 * _FEATURES]), minlength=len(total))
                seen = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(total[seen])], ["lang", "feature", "n"])

    counts = sample.select("text", "lang").mapInArrow(count, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    # One row for each language and feature, of which there is a fixed number.
    found = counts.toArrow()
    names = sorted(set(found["lang"].to_pylist()))
    table = np.zeros((2 * _FEATURES + _scripts()[1], len(names)))
    table[found["feature"].to_numpy(), np.searchsorted(names, found["lang"].to_pylist()) if names else []] = found["n"].to_numpy()
    parts = [np.log((part + 0.1) / (part.sum(0) + 0.1 * _FEATURES)) for part in (table[:_FEATURES], table[_FEATURES : 2 * _FEATURES])]
    scripts = table[2 * _FEATURES :] >= MIN_SCRIPT_SHARE * np.maximum(table[2 * _FEATURES :].sum(0), 1)
    # A script that no language uses rules out none.
    scripts[~scripts.any(1)] = True
    return LanguageModel(names, np.concatenate(parts).astype(np.float32), scripts)


def word_scores(model: LanguageModel, near: np.ndarray, own: np.ndarray, sizes: np.ndarray, script: np.ndarray) -> np.ndarray:
    """How well each word fits each language; 0 for the best one."""
    scores = np.add.reduceat(model.features[near], np.cumsum(sizes) - sizes) + model.features[own]
    scores /= (sizes + 1)[:, None]
    scores[~model.scripts[script]] = _RULED_OUT
    return scores - scores.max(1, keepdims=True)


def best_labels(scores: np.ndarray, bounds: np.ndarray, change: float = CHANGE) -> np.ndarray:
    """The best sequence of labels for the words ``bounds[i]:bounds[i + 1]`` of each text.

    Texts are cut into short stretches. The best way through each is found for
    every first and last label, all stretches at once; then the stretches of a
    text are joined, and their words get the labels of the best way.
    """
    sizes, kinds = np.diff(bounds), scores.shape[1]
    parts = -(-sizes // _STEPS)
    text = np.repeat(np.arange(len(sizes)), parts)
    order = np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)
    places = (bounds[text] + order * _STEPS)[:, None] + np.arange(_STEPS)
    inside = places < bounds[text + 1][:, None]
    # Beyond a text's end nothing speaks for a change.
    steps = np.where(inside[:, :, None], scores[np.where(inside, places, 0)], 0).transpose(1, 0, 2)
    rows = np.arange(len(text))

    ways = np.where(np.eye(kinds, dtype=bool), np.float32(0), np.float32(-1e9))[None].repeat(len(text), 0)
    for step in steps:
        ways = np.maximum(ways, ways.max(2, keepdims=True) - change) + step[:, None]
    total, begin, end = np.zeros((len(sizes), kinds)), np.zeros((len(text), kinds), np.int64), np.zeros(len(text), np.int64)
    by_order = np.split(np.argsort(order, kind="stable"), np.cumsum(np.bincount(order))[:-1]) if len(text) else []
    for now in by_order:
        sums = total[text[now]][:, :, None] + ways[now]
        begin[now], total[text[now]] = sums.argmax(1), sums.max(1)
    last = total.argmax(1)
    for now in reversed(by_order):
        end[now] = last[text[now]]
        last[text[now]] = begin[now, end[now]]

    way = np.where(np.arange(kinds) == begin[rows, end][:, None], np.float32(0), np.float32(-1e9))
    came = np.zeros((_STEPS, len(text), kinds), np.int16)
    for k, step in enumerate(steps):
        best = way.argmax(1)
        switched = way[rows, best][:, None] - change
        came[k] = np.where(switched > way, best[:, None], np.arange(kinds))
        way = np.maximum(way, switched) + step
    labels = np.zeros((len(text), _STEPS), np.int64)
    for k in reversed(range(_STEPS)):
        labels[:, k] = end
        end = came[k][rows, end]
    return labels[inside]


def label_words(model: LanguageModel, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text, number of letters and language (place in ``model.names``) of every word."""
    parts = [(text, sizes, word_scores(model, near, own, sizes, script)) for text, sizes, near, own, script in _words(texts)]
    if not parts:
        return (np.zeros(0, np.int64),) * 3
    text, sizes, scores = (np.concatenate(c) for c in zip(*parts, strict=True))
    return text, sizes, best_labels(scores, np.searchsorted(text, np.arange(len(texts) + 1)))


def tell_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, lang_pred, score and spans for every row.

    ``spans`` lists stretches of one language in order, each with its number
    of words. ``lang_pred`` is the language with most letters (ties: the first
    by name) and ``score`` its share of them. Texts that are null or have no
    letter, and all texts if no language was learnt, are ``und`` with score 0
    and no spans. Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.names, UNKNOWN], object)
        for batch in batches:
            done = 0
            for texts in _slices(batch.column(1)):
                n, kinds = len(texts), len(model.names)
                text, sizes, label = label_words(model, [t or "" for t in texts]) if kinds else (np.zeros(0, np.int64),) * 3
                letters = np.bincount(text * kinds + label, sizes, n * kinds).reshape(n, kinds) if kinds else np.zeros((n, 1))
                total = letters.sum(1)
                best = np.where(total > 0, letters.argmax(1), kinds)
                new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (label[1:] != label[:-1]))) if len(text) else text
                offsets = np.searchsorted(text[new], np.arange(n + 1)).astype(np.int32)
                spans = pa.StructArray.from_arrays([pa.array(names[label[new]], pa.string()), pa.array(np.diff(np.append(new, len(text))))], ["lang", "words"])
                columns = [batch.column(0).slice(done, n), pa.array(names[best], pa.string()), pa.array(letters.max(1) / np.maximum(total, 1)), pa.ListArray.from_arrays(offsets, spans)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "spans"])
                done += n

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(tell, "doc_id long, lang_pred string, score double, spans array<struct<lang:string,words:long>>")
