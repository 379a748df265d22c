"""Find stretches of a text that repeat one sequence of words over and over.

A run is a stretch of words that stay the same when shifted by its period, at
least three periods and 24 words long, which no neighbouring word extends.
Its period is the smallest such shift.

The words of a few hundred texts are compressed together into a grammar: pairs
of neighbouring symbols that occur often become symbols of their own (Re-Pair;
all pairs that no more frequent one overlaps are replaced at once). Every run
lies inside some symbol and crosses the border between its two halves. So runs
are looked for once at the border of each distinct symbol, however often that
symbol occurs, and then carried to all its places. What is found at a place
may go on beyond the symbol; the whole run comes from a larger symbol there,
and shorter finds inside it are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditspark.llm.words import Words, powers, sequences, words_of

MIN_WORDS = 24
MIN_PERIODS = 3
# A run of MIN_WORDS and MIN_PERIODS reaches its period and this many words more to one side of any border in it.
ANCHOR = 4
# A round of pairing must shorten the texts by this share; what is left then is halved.
MIN_GAIN = 0.02
CHUNK = 1 << 20  # comparisons made at a time

_FOUND = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, kept_text string"


@dataclass
class Grammar:
    """Every place of every symbol: words ``start:end``, in halves that meet at ``split``."""

    symbol: np.ndarray
    start: np.ndarray
    split: np.ndarray
    end: np.ndarray


def pair_words(hashes: np.ndarray, bounds: np.ndarray) -> Grammar:
    """Compress the texts ``bounds[i]:bounds[i + 1]`` into one symbol each."""
    n = len(hashes)
    symbols = np.unique(hashes, return_inverse=True)[1].astype(np.int64)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    place, used, parts, often = np.arange(n), n, [], True
    while True:
        inside = text[place[:-1]] == text[place[1:]]
        if not inside.any():
            break
        if often:
            chosen, named = _frequent_pairs(symbols, inside, used)
            often = len(chosen) >= MIN_GAIN * len(place)
        if not often:
            # Halve what is left, each pair with a name of its own.
            first = np.flatnonzero(np.append(True, ~inside))
            within = np.arange(len(place)) - np.repeat(first, np.diff(np.append(first, len(place))))
            chosen = np.flatnonzero(inside & (within[:-1] % 2 == 0))
            named = used + np.arange(len(chosen))
        ends = np.append(place[1:], n)
        parts.append((named, place[chosen], place[chosen + 1], ends[chosen + 1]))
        used = int(named.max()) + 1
        symbols[chosen] = named
        symbols, place = np.delete(symbols, chosen + 1), np.delete(place, chosen + 1)
    return Grammar(*(np.concatenate(c) for c in zip(*parts, strict=True))) if parts else Grammar(*[np.zeros(0, np.int64)] * 4)


def _frequent_pairs(symbols: np.ndarray, inside: np.ndarray, used: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of repeated pairs that no more frequent pair overlaps, and their new symbols."""
    at = np.flatnonzero(inside)
    _, pair, count = np.unique(symbols[at] * used + symbols[at + 1], return_inverse=True, return_counts=True)
    rank = np.full(len(inside) + 2, -1)
    rank[at + 1] = np.where(count[pair] > 1, count[pair] * len(count) + pair, -1)
    own = rank[1:-1]
    # A symbol that follows itself overlaps its own pair: take every other place.
    new = np.flatnonzero(np.append(True, own[1:] != own[:-1])) if len(own) else np.zeros(0, np.int64)
    within = np.arange(len(own)) - np.repeat(new, np.diff(np.append(new, len(own))))
    chosen = np.flatnonzero((own >= 0) & (own >= rank[:-2]) & (own >= rank[2:]) & (within % 2 == 0))
    names, back, taken = np.unique(own[chosen], return_inverse=True, return_counts=True)
    named = (used + np.cumsum(taken > 1) - 1)[back]
    return chosen[taken[back] > 1], named[taken[back] > 1]


class _Shifted:
    """Compares words with those further on, by the hashes of word sequences."""

    def __init__(self, hashes: np.ndarray):
        self.powers = powers(len(hashes) + 1)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * self.powers[:-1])])

    def alike(self, at: np.ndarray, shift: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
        """How many words, at most ``most``, from ``at`` on equal those ``shift`` later; ``step`` is 1 or, backwards, -1."""
        found, size = np.zeros(len(at), np.int64), 1 << int(most.max(initial=0)).bit_length()
        while size := size >> 1:
            tried = np.minimum(found + size, most)
            low, high = (at, at + tried) if step > 0 else (at - tried, at)
            same = (self.sums[high] - self.sums[low]) * self.powers[shift] == self.sums[high + shift] - self.sums[low + shift]
            found = np.where(same & (found + size <= most), tried, found)
        return found


def _chunks(counts: np.ndarray) -> Iterator[slice]:
    """Slices of ``counts`` that add up to about CHUNK each."""
    edges = np.searchsorted(np.cumsum(counts), np.arange(0, counts.sum() + CHUNK, CHUNK), side="right")
    edges[0], edges[-1] = 0, len(counts)
    for low, high in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        if high > low:
            yield slice(low, high)


def _spread(first: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Owner and value of ``first[i], first[i] + 1, ...`` (``counts[i]`` of them)."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts - first, counts)


def _runs_at_borders(hashes: np.ndarray, start: np.ndarray, split: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Runs inside ``start:end`` that cross ``split``: rows of owner, start, end, smallest period."""
    n, found = len(hashes), [np.zeros((0, 4), np.int64)]
    anchors = sequences(hashes, ANCHOR)
    order = np.argsort(anchors, kind="stable")
    new = np.append(False, anchors[order][1:] != anchors[order][:-1])
    name, rank = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
    name[order], rank[order] = np.cumsum(new), np.arange(len(order))
    places, shifted = np.cumsum(new) * (n + 1) + order, _Shifted(hashes)
    longest = (end - start) // MIN_PERIODS
    # The words just before the border recur one period earlier, or those after it one period later.
    for before in (True, False):
        at = split - ANCHOR if before else split
        fits = np.flatnonzero((at > start) if before else (at + ANCHOR < end))
        at, low, high = at[fits], start[fits], end[fits]
        if before:
            first = np.searchsorted(places, name[at] * (n + 1) + np.maximum(low, at - longest[fits]))
            counts = rank[at] - first
        else:
            first = rank[at] + 1
            counts = np.searchsorted(places, name[at] * (n + 1) + np.minimum(high - ANCHOR, at + longest[fits]), side="right") - first
        for part in _chunks(counts):
            owner, other = _spread(first[part], counts[part])
            here, other, floor, top = at[part][owner], order[other], low[part][owner], high[part][owner]
            left, shift = np.minimum(here, other), np.abs(here - other)
            begin = left - shifted.alike(left, shift, left - floor, -1)
            stop = left + ANCHOR + shift
            stop += shifted.alike(left + ANCHOR, shift, top - stop, 1)
            long = stop - begin >= np.maximum(MIN_WORDS, MIN_PERIODS * shift)
            found.append(np.stack([fits[part][owner], begin, stop, shift], 1)[long])
    rows = np.concatenate(found)
    rows = rows[np.lexsort(rows.T[::-1])]
    # The same stretch also shows at multiples of its period.
    return rows[np.append(True, (rows[1:, :3] != rows[:-1, :3]).any(1))] if len(rows) else rows


def find_runs(words: Words) -> np.ndarray:
    """All runs: rows of first word, number of words, period; by first word, then period."""
    grammar = pair_words(words.hashes, words.bounds)
    long = np.flatnonzero(grammar.end - grammar.start >= MIN_WORDS)
    symbols, first, times = np.unique(grammar.symbol[long], return_index=True, return_counts=True)
    if not len(symbols):
        return np.zeros((0, 3), np.int64)
    first = long[first]
    owner, begin, stop, period = _runs_at_borders(words.hashes, grammar.start[first], grammar.split[first], grammar.end[first]).T
    # Carry each run to all places of its symbol.
    places = grammar.start[long[np.argsort(grammar.symbol[long], kind="stable")]]
    run, place = _spread((np.cumsum(times) - times)[owner], times[owner])
    moved = places[place] - grammar.start[first][owner[run]]
    begin, stop, period = begin[run] + moved, stop[run] + moved, period[run]
    order = np.lexsort((-stop, begin, period))
    begin, stop, period = begin[order], stop[order], period[order]
    # What lies inside another run of the same period is a part of it.
    reached = period * (len(words.hashes) + 1) + stop
    whole = np.append(True, reached[1:] > np.maximum.accumulate(reached)[:-1]) if len(reached) else reached > 0
    rows = np.stack([begin, stop - begin, period], 1)[whole]
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def collapse_runs(documents: DataFrame) -> DataFrame:
    """Return doc_id, n_words, runs and kept_text for every row.

    ``runs`` lists start (number of its first word, from 0), length and period
    by start, then period. ``kept_text`` is the text with each run cut to its
    first period, its words joined by one blank. Null texts count as empty.
    Rows that share an id or have none are treated each on its own. Other
    columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(1)):
                runs, n = find_runs(words), len(words.bounds) - 1
                change = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(change, runs[:, 0] + runs[:, 2], 1)
                np.subtract.at(change, runs[:, 0] + runs[:, 1], 1)
                kept = _joined(words, np.flatnonzero(np.cumsum(change)[:-1] == 0))
                offsets = np.searchsorted(runs[:, 0], words.bounds)
                runs[:, 0] -= np.repeat(words.bounds[:-1], np.diff(offsets))
                listed = pa.ListArray.from_arrays(offsets.astype(np.int32), pa.StructArray.from_arrays([pa.array(c) for c in runs.T.copy()], ["start", "length", "period"]))
                sizes = pa.array(np.diff(words.bounds).astype(np.int64))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(words.first, n), sizes, listed, kept], ["doc_id", "n_words", "runs", "kept_text"])

    return texts.mapInArrow(collapse, _FOUND)


def _joined(words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one blank."""
    bounds = np.searchsorted(keep, words.bounds)
    sizes = words.ends[keep] - words.starts[keep] + 1
    sizes[bounds[1:][np.diff(bounds) > 0] - 1] -= 1
    ends = np.append(0, np.cumsum(sizes))
    _, source = _spread(words.starts[keep], sizes)
    data = np.append(words.data, np.uint8(32))[source]
    inner = np.setdiff1d(np.arange(len(keep)), bounds[1:] - 1, assume_unique=False)
    data[ends[inner + 1] - 1] = 32
    return pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(ends[bounds].astype(np.int32)), pa.py_buffer(data))
