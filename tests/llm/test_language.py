"""Languages of texts and of stretches in them, over made-up languages."""

import itertools
import random

import numpy as np
from auditspark.llm.language import best_labels, learn_languages, tell_languages
from tests.llm.rows import CLASHING, odd_documents

from pyspark.sql import functions as F

# Made-up vocabularies; the first two share their script and some letters.
SYLLABLES = {"aa": ["ba", "lo", "ti", "ren"], "bb": ["bu", "lo", "sch", "eg"], "cc": ["да", "не", "го"], "dd": ["να", "ρο", "τι"]}


def words_of(lang, rng, n):
    return ["".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(n)]


def table(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4)
    return df.withColumns({name: F.lit(value) for name, value in {**CLASHING, "score": 1, "spans": "x"}.items()})


def known_texts(rng):
    return [(k, " ".join(words_of(lang, rng, 60)), lang) for k, lang in enumerate([*SYLLABLES] * 20)]


def test_labels_texts_and_their_stretches(spark):
    rng = random.Random(3)
    model = learn_languages(table(spark, known_texts(rng) + [(900, None, "aa"), (901, "text without language", None)]))
    assert model.names == [*SYLLABLES]
    rows = [(k, " ".join(words_of(lang, rng, 8 + 40 * k)), lang) for k, lang in enumerate([*SYLLABLES] * 3)]
    rows += [(100, " ".join(words_of("aa", rng, 90) + words_of("bb", rng, 200) + words_of("dd", rng, 30)), "bb")]
    found = {r.doc_id: r for r in tell_languages(table(spark, rows), model).collect()}
    assert all(found[k].lang_pred == lang and 0 < found[k].score <= 1 for k, _, lang in rows)
    spans = found[100].spans
    assert [s.lang for s in spans] == ["aa", "bb", "dd"]
    assert all(abs(s.words - n) <= 2 for s, n in zip(spans, (90, 200, 30), strict=True)) and sum(s.words for s in spans) == 320


def test_odd_texts(spark):
    rng = random.Random(4)
    model = learn_languages(table(spark, known_texts(rng)))
    rows = [(i, text, None) for i, text in odd_documents()] + [(None, "ba lo", None), (None, "12 --", None), (7000, "lo ti ba " * 500_000, None), (7001, "ba" * 800_000, None)]
    found = tell_languages(table(spark, rows), model).collect()
    assert len(found) == len(rows)
    texts = {i: text for i, text, _ in rows if i is not None}
    for r in found:
        if r.doc_id is not None:
            has_letter = any(c.isalpha() for c in texts[r.doc_id] or "")
            assert (r.lang_pred == "und") == (not has_letter) == (r.score == 0) == (r.spans == [])
    assert sorted(r.lang_pred for r in found if r.doc_id is None) == ["aa", "und"]
    assert {r.lang_pred for r in found if r.doc_id in (7000, 7001)} == {"aa"}


def test_nothing_to_learn_from(spark):
    model = learn_languages(table(spark, []))
    assert [(r.lang_pred, r.score) for r in tell_languages(table(spark, [(1, "some text", "aa")]), model).collect()] == [("und", 0)]
    assert tell_languages(table(spark, []), model).count() == 0


def test_best_labels_are_the_best():
    """Against all possible sequences for short texts, and a plain search for long ones."""
    rng = np.random.default_rng(2)
    for size in (1, 2, 5, 6):
        scores = -rng.integers(0, 9, (size, 3)).astype(np.float32)
        every = itertools.product(range(3), repeat=size)
        value = {way: scores[range(size), way].sum() - 4 * sum(a != b for a, b in itertools.pairwise(way)) for way in every}
        assert value[tuple(best_labels(scores, np.array([0, size]), 4.0).tolist())] == max(value.values())
    sizes = [0, 700, 1, 64, 65, 0, 128]
    bounds = np.append(0, np.cumsum(sizes))
    scores = -rng.integers(0, 9, (bounds[-1], 4)).astype(np.float32)
    labels = best_labels(scores, bounds, 6.0)
    for low, high in itertools.pairwise(bounds.tolist()):
        best = np.zeros(4)
        for k in range(low, high):
            best = np.maximum(best, best.max() - 6 * (k > low)) + scores[k]
        own = labels[low:high]
        assert scores[range(low, high), own].sum() - 6 * (own[1:] != own[:-1]).sum() == best.max()
