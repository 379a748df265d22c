"""Scores of texts: word counts exactly, models by held-out documents."""

import math
import random
import zlib
from collections import Counter

import pytest
from auditspark.llm.byte_model import _least_frequent, score_texts
from auditspark.llm.quality import score_quality
from auditspark.llm.toxicity import learn_toxicity, score_toxicity
from pyspark.sql import functions as F
from tests.llm.rows import WORD, frame, odd_documents, some_text


def tokens(text):
    return [*WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")), None]


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 1


def test_word_scores_are_exact(spark):
    rows = odd_documents()
    counts = Counter(t for i, text in rows if not held_out(i) for t in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    found = {r.doc_id: r for r in score_texts(frame(spark, rows)).collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        own, r = tokens(text), found[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out(i), len(own), sum(t in counts for t in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in own), rel=1e-9)
        assert r.score < 0


def test_context_tree_learns_the_corpus(spark):
    rng = random.Random(3)
    rows = [(k, " ".join(rng.choice(["the", "and", "house", "river", "tree", "stone"]) for _ in range(80))) for k in range(200)]
    noise = "".join(rng.choice("qzxjkvwp") for _ in range(400))
    rows.append((next(k for k in range(1000, 2000) if held_out(k)), noise))
    found = score_texts(frame(spark, rows)).where("held_out").collect()
    assert max(r.bits_per_byte for r in found if r.doc_id < 1000) < 1.2
    assert next(r.bits_per_byte for r in found if r.doc_id >= 1000) > 5


def tree_scores(rows, depth=5):
    """log10 probability of each text under a context tree of whole bytes, node by node."""
    end = b"\xff"
    texts = {i: (text or "").encode().lower() + end for i, text in rows}
    seen, below = Counter(), {}

    def steps(text):
        for k, byte in enumerate(text):
            before = (end * depth + text[:k])[-depth:]
            for bit in range(8):
                yield before, (256 | byte) >> (8 - bit), byte >> (7 - bit) & 1

    for i, text in texts.items():
        for before, node, one in steps(text) if not held_out(i) else ():
            for d in range(depth + 1):
                seen[before[depth - d :], node, one] += 1
                if d:
                    below.setdefault((before[depth - d + 1 :], node), set()).add(before[depth - d :])

    def past(context, node):
        a, b = seen[context, node, 0], seen[context, node, 1]
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)

    weights = {}

    def weighted(context, node):
        if len(context) == depth:
            return past(context, node)
        if (context, node) not in weights:
            own, deeper = past(context, node), sum(weighted(c, node) for c in below.get((context, node), ()))
            high = max(own, deeper)
            weights[context, node] = math.log(0.5) + high + math.log(math.exp(own - high) + math.exp(deeper - high))
        return weights[context, node]

    def chance(before, node):
        mixed, rest, last = 0, 1, 0.5
        for d in range(depth + 1):
            context = before[depth - d :]
            a, b = seen[context, node, 0], seen[context, node, 1]
            last = (b + 0.5) / (a + b + 1) if a + b else last
            share = math.exp(math.log(0.5) + past(context, node) - weighted(context, node)) if d < depth else 1
            mixed, rest = mixed + rest * share * last, rest * (1 - share)
        return mixed

    return {i: sum(math.log10(chance(b, n) if one else 1 - chance(b, n)) for b, n, one in steps(text)) for i, text in texts.items()}


def test_context_tree_tells_whole_bytes_apart(spark):
    rng = random.Random(4)
    rows = [(k, "".join(rng.choice(["a 1", "a01", "a82", "(b3", "@b4", "É", "Stone "]) for _ in range(rng.randrange(30)))) for k in range(40)]
    rows += [(50, None), (51, ""), (52, "a"), (53, "漢字 🙂")]
    expected = tree_scores(rows)
    for r in score_texts(frame(spark, rows)).collect():
        assert r.score == pytest.approx(expected[r.doc_id], rel=1e-5)


def test_few_words_are_frequent(spark):
    for counts in ([5000, 4000] + [1] * 50, [9, 8, 7, 6, 5, 4], [3] * 20, [2, 1]):
        words = spark.createDataFrame(list(enumerate(counts)), "word long, n long")
        least = _least_frequent(words, sum(counts), len(counts), 4)
        assert sum(n > least for n in counts) <= 4
        assert (least == 0) == (len(counts) <= 4)


def test_scores_of_an_empty_corpus(spark):
    assert score_texts(frame(spark, [])).count() == 0
    assert {r.n_tokens for r in score_texts(frame(spark, [(k, None) for k in range(9)])).collect()} == {1}


def toxic_corpus(seed):
    """Documents and labels; the insults are made up for the test."""
    rng = random.Random(seed)
    rows, labels = [], []
    for k in range(600):
        words = some_text(rng, rng.randrange(20, 200)).split(" ")
        toxic = k % 5 == 0
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["Snorfle", "grubbish", "blatherskite", "wumphead"])
        rows.append((k, " ".join(words)))
        labels.append((k, int(toxic)))
    return rows, labels


def test_finds_held_out_toxic_texts(spark):
    rows, labels = toxic_corpus(5)
    documents = frame(spark, [*rows, (None, "snorfle"), (9000, None), (9001, ""), (9002, "snorfle" * 2000)], toxic=1, score=0.5)
    known = spark.createDataFrame([*labels[:450], (None, 1), (3, None), (77777, 1)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in score_toxicity(documents, learn_toxicity(documents, known)).collect()}
    assert len(found) == len(rows) + 4
    right = [found[k].predicted == toxic for k, toxic in labels[450:]]
    assert sum(right) / len(right) > 0.97
    assert found[9000].score == found[9001].score < 0.3
    assert all(0 <= r.score <= 1 for r in found.values())


def test_toxicity_without_labels(spark):
    documents = frame(spark, odd_documents())
    model = learn_toxicity(documents, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {(r.score, r.predicted) for r in score_toxicity(documents, model).collect()} == {(0.0, 0)}


def test_rejects_poor_texts(spark):
    rng = random.Random(7)
    rows, labels = [], []
    for k in range(600):
        poor = k % 4 == 0
        rows.append((k, "#$%& " * 30 + some_text(rng, 20) if poor else some_text(rng, 80, 4000).capitalize() + "."))
        if k < 300:
            labels.append((k, int(not poor)))
    documents = frame(spark, [*rows, (None, None), (9000, ""), (9001, None)], lang="en").withColumn("source", F.concat(F.lit("s"), F.col("doc_id") % 3))
    scored = score_quality(documents, spark.createDataFrame(labels, "doc_id long, quality int"))
    found = {r.doc_id: r.good for r in scored.collect()}
    assert len(found) == 603 and None not in found.values()
    assert all(found[k] == (k % 4 != 0) for k in range(300, 600))
    assert set(documents.columns) <= set(scored.columns)


def test_quality_without_labels_keeps_all(spark):
    documents = frame(spark, odd_documents(), lang="en", source="s")
    assert score_quality(documents, spark.createDataFrame([], "doc_id long, quality int")).where("good").count() == documents.count()
