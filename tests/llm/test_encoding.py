"""Token ids, packing, fingerprints and vectors, against libraries and plain Python."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from auditspark.llm.fingerprints import compare_edited, containment, distinct_runs, merge, resemblance, sketch
from auditspark.llm.packing import pack_documents
from auditspark.llm.pieces import encode_texts
from auditspark.llm.vector_dedup import link_vectors
from tests.llm.rows import frame, odd_documents, smallest_reachable, some_text

ODD_TEXTS = ["  two  blanks ", "\n\nlines\n \t tab", "▁ ▁▁x", "<s> </s> <unk> <0x41>", "hello, World's 1234567!!", "ÀÉÎ漢字かな🙂\u0000​﻿", "aaaaaaaaaaaaaaaa", "naïve co-operation" * 40, "é   x", "<|endoftext|> <|startoftext|>"]


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def test_encodes_like_the_library(spark, tokenizers):
    import sentencepiece

    model_file = os.path.join(tokenizers, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    rng = random.Random(2)
    random_texts = ["".join(rng.choice("abcdetns .,\n'éü漢") for _ in range(200)) for _ in range(100)]
    rows = odd_documents() + [(5000 + k, text) for k, text in enumerate(ODD_TEXTS + random_texts)]
    found = {r.doc_id: r for r in encode_texts(frame(spark, rows), model_file).collect()}
    for i, text in rows:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(found[i].ids, "<u4").tolist() == ids, text
        assert found[i].decoded == library.decode(ids)


def test_packs_every_token_once(spark, tokenizers):
    from tokenizers import Tokenizer

    tokenizer_file = os.path.join(tokenizers, "word_bpe_49k.json")
    library = Tokenizer.from_file(tokenizer_file)
    rng = random.Random(4)
    special = ["Hi <|endoftext|> there", "A<|startoftext|>B. <|ENDOFTEXT|>!", "<|endoftext|><|endoftext|>", "<|endof text|>, <|EndOfText|>"]
    rows = odd_documents() + [(5000 + k, text) for k, text in enumerate([*ODD_TEXTS, *special])] + [(6000 + k, some_text(rng, rng.randrange(50, 900))) for k in range(80)]
    packed = pack_documents(frame(spark, rows), tokenizer_file).collect()
    pieces, sequences = {}, {}
    for r in packed:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    for i, text in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert [(r.piece, r.start, r.length) for r in own] == [(k, s, min(2048, len(ids) - s)) for k, s in enumerate(range(0, len(ids), 2048))], text
        assert [r.ids_crc32 for r in own] == [zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes()) for r in own], text
    for members in sequences.values():
        at = 0
        for r in sorted(members, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 2048
    assert len(sequences) <= -(-sum(r.length for r in packed) // 2048) + 1


def test_packs_nothing(spark, tokenizers):
    assert pack_documents(frame(spark, []), os.path.join(tokenizers, "word_bpe_49k.json")).count() == 0


def test_compares_edited_texts(spark):
    rows = sorted(odd_documents())
    found = {r.doc_id: r for r in compare_edited(frame(spark, rows)).collect()}
    prints = {}
    for (i, text), (_, following) in zip(rows, rows[1:] + rows[:1], strict=True):
        text, following, r = text or "", following or "", found[i]
        edited = text[: len(text) - len(text) // 2] + following[: len(text) // 2]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert prints.setdefault(text, r.fingerprint) == r.fingerprint
        assert (r.near_edited == 1) >= (edited == text)
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
    assert compare_edited(frame(spark, [])).count() == 0
    assert compare_edited(frame(spark, [(7, "alone")])).count() == 1


def test_sketches_estimate_and_merge():
    rng = random.Random(6)
    a, b = some_text(rng, 3000, 10**6), some_text(rng, 3000, 10**6)
    both = a + " " + b
    assert (merge(sketch(a), sketch(b)) == sketch(a + "\0" * 12 + b)).mean() > 0.95
    assert distinct_runs(sketch(a)) == pytest.approx(len({a[k : k + 12] for k in range(len(a) - 11)}), rel=0.3)
    assert resemblance(sketch(a), sketch(both)) == pytest.approx(0.5, abs=0.15)
    assert containment(sketch(a), sketch(both)) > 0.75


def test_links_near_vectors(spark):
    rng = np.random.default_rng(1)
    rows, base = [], rng.standard_normal((30, 32))
    for k in range(400):
        vector = base[k % 30] + rng.standard_normal(32) * rng.choice([0, 0.02, 0.1, 0.2, 1])
        rows.append((k * 2, [float(x) for x in vector * rng.choice([1, 3])], k % 3 if k % 17 else None))
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [None] + [1.0] * 31, [1.0, 2.0]]
    rows += [(9001 + k, v, 1) for k, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(4)
    found = {r.vec_id: r for r in link_vectors(df, block=50).collect()}
    links, near = [], {i: 0 for i, _, _ in rows}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows[:400] if label is not None}
    labels = {i: label for i, _, label in rows}
    for a in unit:
        for b in unit:
            if a < b and labels[a] == labels[b] and unit[a] @ unit[b] >= 0.98:
                links.append((a, b))
                near[a] += 1
                near[b] += 1
    reached = smallest_reachable(near, links)
    assert len(links) > 200 and len(found) == len(rows)
    wrong = [i for i in near if (found[i].n_links, found[i].component_id, found[i].kept) != (near[i], reached[i], reached[i] == i)]
    assert not wrong
