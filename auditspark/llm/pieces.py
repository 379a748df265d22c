"""Encode and decode text exactly as a SentencePiece BPE model does.

Merging pairs of pieces step by step gives one encoding of a text. It is the
only sequence of pieces in which every two neighbours, merged afresh from
their characters, come out as the same two pieces. So the encoder takes the
longest piece at each place, goes on while neighbours are compatible, and
otherwise steps back to a shorter piece; places from which no way led to the
end are marked in a bit field and not tried again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
MAX_WORDS = 1_000_000  # words whose ids a task remembers


class PieceCodec:
    """The pieces of one model file, prepared for encoding and decoding."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.begin, self.end, self.unknown = model.bos_id(), model.eos_id(), model.unk_id()
        special = {i for i in ids if model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        self.bytes_ids = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
        self.scores = {model.id_to_piece(i): model.get_score(i) for i in ids if i not in special}
        self.ids = {model.id_to_piece(i): i for i in ids if i not in special}
        self.texts = [b"" if i in special else model.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        for value, i in self.bytes_ids.items():
            self.texts[i] = bytes([value])
        self.packed = {piece: np.array([i], "<u4").tobytes() for piece, i in self.ids.items()}
        # A piece that merging never makes can't be part of an encoding.
        self.halves: dict[str, tuple[str, str]] = {}
        made = [p for p in self.ids if len(p) == 1 or self.merge(p) == [p]]
        self.pieces = ahocorasick.Automaton()
        for piece in made:
            self.pieces.add_word(piece, piece)
        self.pieces.make_automaton()
        # No piece spans a blank inside, so texts fall apart into words.
        self.by_word = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in made)
        self.fits: dict[tuple[str, str], bool] = {}
        self.words: dict[str, bytes] = {}

    def merge(self, text: str) -> list[str]:
        """Merge the best pair of neighbours again and again, the first of equals first."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:], strict=False)]
            best = max(scores)
            if best == -np.inf:
                break
            k = scores.index(best)
            if len(parts) == 2:
                self.halves.setdefault(text, (parts[0], parts[1]))
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def compatible(self, a: str, b: str) -> bool:
        """Whether merging leaves a seam between two neighbours; answers are remembered."""
        if len(self.fits) > MAX_WORDS:
            self.fits.clear()
        found = self.fits[a, b] = self._stays_apart(a, b)
        return found

    def _stays_apart(self, a: str, b: str) -> bool:
        """Whether merging ``a + b`` from its characters makes ``a`` and ``b``.

        Takes the merges inside both pieces back, the latest first. At each
        moment the parts next to the seam must not merge before the merge that
        was just taken back; of equal merges, the left one comes first.
        """
        next_score, seam_first = -np.inf, True
        while True:
            seam = self.scores.get(a + b)
            if seam is not None and (seam > next_score or seam == next_score and seam_first):
                return False
            left, right = self.halves.get(a), self.halves.get(b)
            if left is None and right is None:
                return True
            if right is None or left is not None and self.scores[a] < self.scores[b]:
                next_score, seam_first, a = self.scores[a], False, left[1]
            else:
                next_score, seam_first, b = self.scores[b], True, right[0]

    def split(self, text: str) -> list[str]:
        """The pieces of ``text``; characters that no piece has stand alone."""
        starting: list[list[str]] = [[c] for c in text]
        for last, piece in self.pieces.iter(text):
            if len(piece) > 1:
                starting[last + 1 - len(piece)].append(piece)
        parts: list[str] = []
        at, failed, fits, compatible = 0, 0, self.fits, self.compatible
        choices = starting[0].copy() if text else []
        while at < len(text):
            before = parts[-1] if parts else None
            while choices:
                piece = choices.pop()
                if failed >> (at + len(piece)) & 1:
                    continue
                if before is None or (fits[before, piece] if (before, piece) in fits else compatible(before, piece)):
                    parts.append(piece)
                    at += len(piece)
                    choices = starting[at].copy() if at < len(text) else []
                    break
            else:
                failed |= 1 << at
                piece = parts.pop()
                at -= len(piece)
                choices = [p for p in starting[at] if len(p) < len(piece)]
        return parts

    def _ids(self, text: str) -> bytes:
        pieces = self.split(text)
        try:
            return b"".join([self.packed[p] for p in pieces])
        except KeyError:
            ids: list[int] = []
            for piece in pieces:
                if piece in self.ids:
                    ids.append(self.ids[piece])
                elif self.bytes_ids:
                    ids += (self.bytes_ids[b] for b in piece.encode("utf-8"))
                elif not ids or ids[-1] != self.unknown:
                    ids.append(self.unknown)
            return np.array(ids, "<u4").tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Ids with begin and end, as little-endian unsigned 32-bit integers."""
        ids = [np.array([self.begin], "<u4").tobytes()]
        if text:
            text = SPACE + text.replace(" ", SPACE)
            parts = re.findall(f"{SPACE}+[^{SPACE}\n]*|\n|[^{SPACE}\n]+", text) if self.by_word and "\n" not in self.ids else [text]
            known = self.words
            for part in parts:
                found = known.get(part)
                if found is None:
                    if len(known) >= MAX_WORDS:
                        known.clear()
                    found = known[part] = self._ids(part)
                ids.append(found)
        ids.append(np.array([self.end], "<u4").tobytes())
        return np.frombuffer(b"".join(ids), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, without the blank that encoding puts first."""
        data = b"".join(map(self.texts.__getitem__, ids.tolist()))
        return data.removeprefix(b" ").decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(model_file: str) -> PieceCodec:
    """One codec a model and Python worker; tasks of a worker share its words."""
    return PieceCodec(model_file)


def encode_texts(documents: DataFrame, model_file: str) -> DataFrame:
    """Return doc_id, ids (little-endian unsigned 32-bit integers) and decoded for every row.

    ``ids`` start with the model's begin id and end with its end id; ``decoded``
    is the text made from them again. Null texts count as empty. The model
    file must be at the same path on every machine. Other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model_file)
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                ids = [own.encode(text or "") for text in part.column(1).to_pylist()]
                columns = [part.column(0), pa.array([i.tobytes() for i in ids], pa.binary()), pa.array(map(own.decode, ids), pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(encode, "doc_id long, ids binary, decoded string")
