"""Pack tokenised documents into as few fixed-length sequences as possible.

Islands of a few thousand pieces each run a grouping genetic algorithm. Its
individuals are whole packings; a crossover puts well-filled sequences of one
into another, drops the sequences there that repeat a piece, and best-fits
what lost its place. After each era the elite, sequences that are all but
full, settle for good, and all other pieces migrate to new islands.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditspark.llm.groups import grouped
from auditspark.llm.storage import stored

MAX_TOKENS = 2048
ISLAND_PIECES = 4096
ERAS = 3
ELITE_FREE = 2  # tokens that an elite sequence may leave free
POPULATION = 4
GENERATIONS = 12
MAX_WORDS = 1_000_000  # words whose ids a task remembers

# Marks after a letter up to the word's end; else the empty place at its end.
_MARKS = re.compile(rb"(?<=[a-z])[.,!?;:&%$#*|]+$|\Z")
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordTokenizer:
    """Token ids of texts from a ``tokenizers`` file that never joins words.

    Blanks separate words before any merge, so words are encoded once each and
    remembered. A special token inside a text is one id, as the library has it.
    """

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile(b"|".join(map(re.escape, special)) or b"(?!)")
        # Without case, other text can look like a special token; it isn't one.
        self.plain = Tokenizer.from_file(tokenizer_file)
        self.plain.encode_special_tokens = True
        self.words: dict[bytes, bytes] = {}

    def _split(self, text: bytes) -> list[bytes]:
        """Words in lower case; those with a special token keep theirs and follow a blank."""
        if not self.special.search(text):
            return text.lower().split()
        return [b" " + word if self.special.search(word) else word.lower() for word in text.split()]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text. ASCII letters are lowered first, as the tokenizer does itself."""
        if len(self.words) >= MAX_WORDS:
            self.words.clear()
        known = self.words
        split = [self._split(text.encode()) for text in texts]
        new = {w for words in split for w in words if w not in known}
        for word in [w for w in new if w.startswith(b" ")]:
            known[word] = np.array(self.tokenizer.encode(word[1:].decode(), add_special_tokens=False).ids, "<u4").tobytes()
            new.remove(word)
        # Marks at a word's end are tokens of their own.
        ends = {w: _MARKS.search(w).start() for w in new}
        parts = {part for w, end in ends.items() for part in (w[:end], w[end:]) if part and part not in known}
        parts = list(parts)
        for part, found in zip(parts, self.plain.encode_batch_fast([p.decode() for p in parts], add_special_tokens=False), strict=True):
            known[part] = np.array(found.ids, "<u4").tobytes()
        for word, end in ends.items():
            if 0 < end < len(word):
                known[word] = known[word[:end]] + known[word[end:]]
        return [np.frombuffer(b"".join(map(known.__getitem__, words)), "<u4") for words in split]


@lru_cache(maxsize=2)
def word_tokenizer(tokenizer_file: str) -> WordTokenizer:
    """One tokenizer a file and Python worker."""
    return WordTokenizer(tokenizer_file)


class Packing:
    """Sequences as lists of pieces, found by the room they have left."""

    def __init__(self, sizes: list[int], capacity: int):
        self.sizes, self.capacity = sizes, capacity
        self.sequences: dict[int, list[int]] = {}
        self.free: dict[int, int] = {}
        self.with_free: dict[int, list[int]] = {}
        self.rooms = 0  # bit n: some sequence has n tokens free
        self.next = 0

    def add(self, pieces: list[int]) -> None:
        self.sequences[self.next] = list(pieces)
        self._room(self.next, self.capacity - sum(self.sizes[p] for p in pieces))
        self.next += 1

    def _room(self, sequence: int, free: int) -> None:
        self.free[sequence] = free
        self.with_free.setdefault(free, []).append(sequence)
        self.rooms |= 1 << free

    def best_fit(self, pieces: list[int]) -> None:
        """Place each piece where it leaves the least room, the order given."""
        for piece in pieces:
            size = self.sizes[piece]
            rooms = self.rooms >> size
            if not rooms:
                self.add([piece])
                continue
            free = size + (rooms & -rooms).bit_length() - 1
            sequence = self.with_free[free].pop()
            if not self.with_free[free]:
                self.rooms ^= 1 << free
            self.sequences[sequence].append(piece)
            self._room(sequence, free - size)

    def fitness(self) -> tuple[int, float]:
        """Fewer sequences first, then room gathered in few of them."""
        return -len(self.sequences), sum(f * f for f in self.free.values())


def crossover(giver: Packing, taker: Packing, rng: random.Random) -> Packing:
    """Inject half of the best-filled sequences of ``giver`` into ``taker``."""
    ranked = sorted(giver.sequences, key=giver.free.__getitem__)
    injected = [giver.sequences[s] for s in ranked[: len(ranked) // 2 + 1] if rng.random() < 0.5]
    taken = {p for pieces in injected for p in pieces}
    child = Packing(taker.sizes, taker.capacity)
    displaced = []
    for pieces in taker.sequences.values():
        if taken.isdisjoint(pieces):
            injected.append(pieces)
        else:
            displaced += (p for p in pieces if p not in taken)
    for pieces in injected:
        child.add(pieces)
    child.best_fit(sorted(displaced, key=child.sizes.__getitem__, reverse=True))
    return child


def pack_island(sizes: list[int], capacity: int, seed: int, population: int = POPULATION, generations: int = GENERATIONS) -> Packing:
    """Pack pieces of the given sizes; stops early at the fewest sequences possible."""
    rng = random.Random(seed)
    fewest = -(-sum(sizes) // capacity)
    packings: list[Packing] = []
    for k in range(population):
        packing = Packing(sizes, capacity)
        packing.best_fit(sorted(range(len(sizes)), key=lambda p, k=k: -sizes[p] * (1 + k * 0.05 * rng.random())))
        packings.append(packing)
        if len(packing.sequences) <= fewest:
            return packing
    for _ in range(generations):
        giver, taker = rng.sample(packings, 2)
        packings.append(crossover(giver, taker, rng))
        packings.remove(min(packings, key=Packing.fitness))
        if len(packings[-1].sequences) <= fewest:
            break
    return max(packings, key=Packing.fitness)


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = MAX_TOKENS, end_id: int = 0, island: int = ISLAND_PIECES, eras: int = ERAS) -> DataFrame:
    """Return one row for each piece of a document and its place in a sequence.

    A document is its token ids and then ``end_id``; null texts are empty. Only
    documents longer than ``capacity`` are cut, into pieces of that length and
    a rest. Columns: doc_id, piece (from 0), start (the document's ids before
    it), length, ids_crc32 (of little-endian unsigned 32-bit ids), sequence_id,
    offset (place in the sequence, without gaps). The tokenizer file must be at
    the same path on every machine. Other columns are ignored.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = word_tokenizer(tokenizer_file), np.array([end_id], "<u4")
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part, rows = batch.slice(low, 256), []
                encoded = tokenizer.encode([t or "" for t in part.column(1).to_pylist()])
                for doc_id, ids in zip(part.column(0).to_pylist(), encoded, strict=True):
                    ids = np.append(ids, end)
                    for k, start in enumerate(range(0, len(ids), capacity)):
                        own = ids[start : start + capacity]
                        rows.append((doc_id, k, start, len(own), zlib.crc32(own.tobytes())))
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], [f.split()[0] for f in _PIECES.split(", ")])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = stored(texts.mapInArrow(cut, _PIECES).withColumn("row", F.monotonically_increasing_id()), "pieces")
    placed = pieces.where(F.col("length") == capacity).select("row", (-1 - F.col("row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    left = pieces.where(F.col("length") < capacity).select("row", "length")
    for era in range(eras):
        islands = -(-left.count() // island)
        if not islands:
            break
        packed = stored(_era(left, islands, capacity, era), "packing")
        settled = F.lit(True) if era == eras - 1 else F.col("free") <= ELITE_FREE
        placed = placed.union(packed.where(settled).select("row", "sequence_id", "offset"))
        left = packed.where(~settled).select("row", "length")
    return pieces.join(placed, "row").drop("row")


def _era(left: DataFrame, islands: int, capacity: int, era: int) -> DataFrame:
    """Pack the pieces of each island; an island's sequences get ids of their own."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([("row", pa.int64()), ("length", pa.int64()), ("island", pa.int64())]))
        own = table.column("island").to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(own)) + 1).tolist(), len(own)]
        for low, high in zip(edges, edges[1:], strict=False):
            if high == low:
                continue
            sizes, name = table.column("length")[low:high].to_pylist(), int(own[low])
            packing = pack_island(sizes, capacity, name)
            order, sequences, offsets, free = [], [], [], []
            for k, (sequence, members) in enumerate(packing.sequences.items()):
                at = 0
                for piece in members:
                    order.append(low + piece)
                    sequences.append(((era << 40) + name) * 2**20 + k)
                    offsets.append(at)
                    free.append(packing.free[sequence])
                    at += sizes[piece]
            rows = table.take(pa.array(order))
            yield pa.RecordBatch.from_arrays(
                [rows.column("row").combine_chunks(), rows.column("length").combine_chunks(), pa.array(sequences, pa.int64()), pa.array(offsets, pa.int64()), pa.array(free, pa.int32())],
                ["row", "length", "sequence_id", "offset", "free"],
            )

    named = left.withColumn("island", F.pmod(F.xxhash64("row", F.lit(era)), F.lit(islands)))
    return grouped(named, "island").mapInArrow(pack, "row long, length long, sequence_id long, offset long, free int")
