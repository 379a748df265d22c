"""The document pipeline on a folder of small tables."""

import os
import random

import pytest
from tests.llm.rows import frame, odd_documents, some_text


def test_packs_what_the_stages_keep(spark, scratch):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    import corpus_pipeline

    rng = random.Random(8)
    rows = odd_documents() + [(2000 + k, some_text(rng, 60, 3000)) for k in range(60)]
    frame(spark, rows, lang="en", source="s", n_chars=1).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(2000 + k, 1, 0) for k in range(30)] + [(2040, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    packed = {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()}
    assert packed <= {i for i, _ in rows}
    assert len({i for i in packed if i >= 2000}) > 50
    assert len(packed) < len(rows)  # copies left


def test_keeps_one_of_similar_rows_that_share_an_id_or_have_none(spark):
    from corpus_pipeline import keep_one_of_similar

    rng = random.Random(9)
    a, b, c, d, e = (some_text(rng, 60, 3000) for _ in range(5))
    rows = [(2, a), (5, a), (5, b), (7, c), (7, c), (None, d), (None, d), (None, e), (9, e), (None, None), (None, None)]
    kept = keep_one_of_similar(spark, frame(spark, rows), "")
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted([(2, a), (5, b), (7, c), (None, d), (9, e), (None, None), (None, None)], key=str)
