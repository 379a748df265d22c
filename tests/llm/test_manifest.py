"""The hash tree, against one built in plain Python."""

import hashlib
import random

from auditspark.llm.manifest import fold, proof, prove_rows, row_digest
from pyspark.sql import functions as F
from tests.llm.rows import CLASHING, odd_documents

SCHEMA = "doc_id long, source string, text string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves):
    """The root, and for each leaf the hashes beside its way up."""
    beside, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for own, k in zip(beside, at, strict=True):
            own += [h for j, h in enumerate(level[k - k % 3 : k - k % 3 + 3]) if j != k % 3]
        at = [k // 3 for k in at]
        level = [digest(*level[k : k + 3]) for k in range(0, len(level), 3)]
    return level[0], beside


def expected(rows):
    """Leaf, subroot, root and proof of rows whose ids are their own."""
    groups = {}
    for row in sorted(rows):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: tree([leaf(*row) for row in groups[name]]) for name in names}
    root, above = tree([trees[name][0] for name in names])
    return {row[0]: (leaf(*row), trees[name][0], root, "".join(own + above[k])) for k, name in enumerate(names) for row, own in zip(groups[name], trees[name][1], strict=True)}


def proven(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).repartition(5).withColumns({name: F.lit(value) for name, value in {**CLASHING, "way": 1, "slot": 2}.items()})
    found = prove_rows(df.withColumn("leaf", row_digest("doc_id", "source", "text")))
    return found.withColumns({"proof": proof(F.col("way")), "folded": fold(F.col("leaf"), F.col("way"))}).collect()


def test_matches_a_plain_tree(spark):
    rng = random.Random(5)
    sources = [None, "", "é", "z", "Z", "a b", *(f"s{k}" for k in range(30))]
    rows = [(i - 10, rng.choice(sources), text) for i, text in odd_documents()]
    # One source beyond a block of leaves, with ids far apart; one with a single row.
    rows += [(rng.choice([1, -1]) * (2**40 + 977_777 * k * k), "large", str(k)) for k in range(5000)] + [(10**15, "single", "x")]
    wanted, found = expected(rows), proven(spark, rows)
    assert len(found) == len(rows)
    for r in found:
        assert (r.leaf, r.subroot, r.root, r.proof) == wanted[r.doc_id]
        assert r.folded == r.root


def test_shared_and_missing_ids(spark):
    """Copies share a leaf; every row keeps a proof that holds for it alone."""
    rows = [(1, "a", "x")] * 3 + [(2, "a", "y"), (2, "a", "z"), (None, "a", "p"), (None, "a", "q"), (None, None, None), (3, "a", "last"), (2, "b", "y")]
    found = proven(spark, rows)
    assert sorted(map(str, ((r.doc_id, r.source, r.text) for r in found))) == sorted(map(str, rows))
    assert {r.root for r in found} == {r.folded for r in found} and len({r.root for r in found}) == 1
    assert len({(r.leaf, r.way) for r in found}) == len(set(rows))
    own = [leaf(1, "a", "x"), leaf(3, "a", "last")] + sorted(leaf(*row) for row in set(rows) if row[1] == "a" and row[0] in (2, None))
    assert {r.subroot for r in found if r.source == "a"} == {tree(own)[0]}


def test_no_rows(spark):
    assert proven(spark, []) == []
