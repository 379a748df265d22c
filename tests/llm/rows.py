"""Documents that the tests make up, odd ones included."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Names that operators use for columns of their own.
CLASHING = {"n_words": "x", "component": "x", "row": "x", "key": "x", "lines_removed": "x", "version": "x"}


def some_text(rng, words, vocabulary=400):
    return " ".join(f"w{int(rng.random() ** 2 * vocabulary)}" for _ in range(words))


def odd_documents(seed=1):
    """(doc_id, text) with copies, near copies, shared passages, nulls and blanks of all kinds."""
    rng = random.Random(seed)
    texts = [some_text(rng, rng.randrange(5, 120)) for _ in range(40)]
    passage = some_text(rng, 40)
    texts += [f"{some_text(rng, 20)} {passage}\n{some_text(rng, 9)}" for _ in range(12)]
    texts += [texts[3], texts[3], texts[3].upper(), texts[5] + " more words here", "almost " + texts[7]]
    texts += [None, "", " \t\n ", "one", "one", "Two words", "a b c d", "A b  c d", "é ü ß 漢字 🙂 " * 5, "x" * 5000, some_text(rng, 3000), "tie tie tie tie tie tie tie tie tie tie tie tie tie tie"]
    rng.shuffle(texts)
    rows = [(3 * k + 1, text) for k, text in enumerate(texts)]
    return rows


def frame(spark, rows, **columns):
    """A table of ``rows`` with further columns whose names may clash."""
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    from pyspark.sql import functions as F

    return df.withColumns({name: F.lit(value) for name, value in {**CLASHING, **columns}.items()})


def smallest_reachable(ids, links):
    """The smallest id that each id reaches."""
    reached = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(reached[a], reached[b])
            changed |= reached[a] != least or reached[b] != least
            reached[a] = reached[b] = least
    return reached
