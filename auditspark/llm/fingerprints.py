"""Bottom-k sketches of documents.

A fingerprint keeps the ``size`` smallest hashes of a text's runs of twelve
characters. Fingerprints of parts merge to that of the whole, and two of them
estimate resemblance, containment and the number of distinct runs.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditspark.llm.words import mix, sequences

RUN_CHARS = 12
SIZE = 128
_HASH_BITS = 48

_EDITED = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def sketch(text: str, size: int = SIZE) -> np.ndarray:
    """The sorted ``size`` smallest distinct hashes of a text; shorter texts have one run."""
    points = mix(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1))
    hashes = sequences(points, min(RUN_CHARS, len(points)) or 1) >> np.uint64(64 - _HASH_BITS)
    if len(hashes) > 8 * size:
        # Nearly always enough for ``size`` distinct hashes, and far fewer to sort.
        low = np.unique(hashes[hashes < np.uint64((4 * size << _HASH_BITS) // len(hashes))])
        if len(low) >= size:
            return low[:size]
    return np.unique(hashes)[:size]


def to_text(hashes: np.ndarray) -> str:
    """Six bytes a hash, in base64."""
    return base64.b64encode(hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : _HASH_BITS // 8].tobytes()).decode()


def from_text(fingerprint: str) -> np.ndarray:
    data = np.frombuffer(base64.b64decode(fingerprint), np.uint8).reshape(-1, _HASH_BITS // 8)
    return np.pad(data, ((0, 0), (0, 8 - _HASH_BITS // 8))).reshape(-1).view("<u8").astype(np.uint64)


def merge(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> np.ndarray:
    """The sketch of two texts together."""
    return np.union1d(a, b)[:size]


def distinct_runs(a: np.ndarray, size: int = SIZE) -> float:
    """Estimated number of distinct runs; exact below ``size``."""
    return float(len(a)) if len(a) < size else (size - 1) * 2.0**_HASH_BITS / float(a[size - 1])


def resemblance(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of the runs of either text that both have; 1 if both are empty."""
    both = merge(a, b, size)
    return len(np.intersect1d(np.intersect1d(a, b, True), both, True)) / len(both) if len(both) else 1.0


def containment(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of the first text's runs that the second has; 1 if the first is empty."""
    shared = resemblance(a, b, size) * distinct_runs(merge(a, b, size), size)
    return min(1.0, shared / distinct_runs(a, size)) if len(a) else 1.0


def compare_edited(documents: DataFrame, size: int = SIZE) -> DataFrame:
    """Fingerprint every text, and the same text with its end overwritten.

    The last half of a text's characters gives way to as many first characters
    of the next document (all, if it has fewer) by ascending doc_id; the last
    document is followed by the first. Returns doc_id, n_chars, edited_sha256,
    both fingerprints, and their likeness to each other (near_edited) and to
    the next document (near_next). Null texts count as empty. Rows without an
    id come first; rows that share an id follow each other by text. Other
    columns are ignored.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    texts = documents.select(key.alias("key"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Ranges start at ids that exist, so each range knows which id follows it.
    shares = [k / (4 * tasks) for k in range(4 * tasks)]
    starts = sorted(set(texts.agg(F.percentile_approx("key", shares, 100 * tasks)).first()[0] or []))
    ranges = F.size(F.filter(F.array(*map(F.lit, starts or [0])), lambda start: start <= F.col("key"))) - 1
    owned = texts.select(ranges.alias("range"), F.lit(0).alias("after"), "key", "text")
    follower = owned.where(F.col("key").isin(starts)).select(F.pmod(F.col("range") - 1, F.lit(max(1, len(starts)))).alias("range"), F.lit(1).alias("after"), "key", "text")
    order = ("range", "after", "key", "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = []
            for place, after, key, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held and held[0] != place:
                    held = None
                if after and held is None:
                    continue
                hashes = sketch(text, size)
                if held:
                    rows.append(_compared(*held[1:], text, hashes, size))
                held = None if after else (place, key, text, hashes)
            columns = list(zip(*rows, strict=True)) or [[]] * 7
            types = (pa.int64(), pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], [f.split()[0] for f in _EDITED.split(", ")])

    return owned.union(follower).repartition(tasks, "range").sortWithinPartitions(*order).mapInArrow(compare, _EDITED)


def _compared(key: int, text: str, hashes: np.ndarray, following: str, next_hashes: np.ndarray, size: int) -> tuple:
    half = len(text) // 2
    edited = text[: len(text) - half] + following[:half]
    changed = sketch(edited, size)
    digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
    near = resemblance(hashes, changed, size), resemblance(hashes, next_hashes, size)
    return (None if key == -(2**63) else key, len(text), digest, to_text(hashes), to_text(changed), *near)
