"""Repeated word sequences, against a search over all periods."""

import random

from auditspark.llm.periodic_runs import collapse_runs
from tests.llm.rows import WORD, frame, odd_documents


def runs_of(words):
    found, n = {}, len(words)
    for period in range(1, n // 3 + 1):
        at = 0
        while at + period < n:
            end = at
            while end + period < n and words[end] == words[end + period]:
                end += 1
            if end > at and end + period - at >= max(24, 3 * period):
                found.setdefault((at, end + period), period)
            at = end + 1
    return sorted((low, high - low, period) for (low, high), period in found.items())


def repetitive_texts(seed, count):
    """Made-up texts of short sequences repeated at random, some shared between texts."""
    rng, texts = random.Random(seed), []
    for _ in range(count):
        text = []
        while rng.random() < 0.8:
            part = [f"w{rng.randrange(rng.choice([1, 2, 3, 20]))}" for _ in range(rng.randrange(1, 15))] * rng.randrange(1, 12)
            text += part[: len(part) - rng.randrange(4)]
            if texts and rng.random() < 0.3:
                text += rng.choice(texts)[:500]
        texts.append(text)
    return [" ".join(t) for t in texts]


def test_finds_all_runs(spark):
    rows = [*odd_documents(), *((5000 + k, text) for k, text in enumerate(repetitive_texts(3, 150)))]
    rows += [(9000, "again " * 30), (9000, "again " * 30), (None, "a b " * 20)]
    found = {}
    for r in collapse_runs(frame(spark, rows)).collect():
        found.setdefault(r.doc_id, []).append(r)
    assert sum(map(len, found.values())) == len(rows)
    for doc_id, text in rows:
        words = WORD.findall(text or "")
        runs = runs_of(words)
        dropped = {k for low, size, period in runs for k in range(low + period, low + size)}
        for r in found[doc_id]:
            assert (r.n_words, [tuple(run) for run in r.runs]) == (len(words), runs), text
            assert r.kept_text == " ".join(w for k, w in enumerate(words) if k not in dropped)


def test_texts_above_a_slice(spark):
    """Texts beyond a megabyte, among them one word repeated throughout."""
    long = " ".join(f"w{k}" for k in range(200_000))
    rows = [(1, "same " * 300_000), (2, long), (3, long + " " + long + " " + long), (4, "short")]
    found = {r.doc_id: r for r in collapse_runs(frame(spark, rows)).collect()}
    assert [tuple(run) for run in found[1].runs] == [(0, 300_000, 1)] and found[1].kept_text == "same"
    assert found[2].runs == [] and found[2].kept_text == long
    assert [tuple(run) for run in found[3].runs] == [(0, 600_000, 200_000)] and found[3].kept_text == long
    assert found[4].kept_text == "short"


def test_no_documents(spark):
    assert collapse_runs(frame(spark, [])).count() == 0
