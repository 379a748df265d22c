"""Repeated word sequences, near copies and repeated lines, against plain Python."""

import random
from collections import Counter

import numpy as np
from auditspark.llm.line_dedup import drop_boilerplate, page_host, page_text
from auditspark.llm.ngram_join import bitmap, common_ngrams, family_meetings, first_cells, link_similar, possible_groups, rare_first
from auditspark.llm.substring_dedup import remove_repeats
from pyspark.sql import functions as F
from tests.llm.rows import WORD, frame, odd_documents, smallest_reachable, some_text


def kept_words(rows, size):
    first = {}
    split = {i: WORD.findall(text or "") for i, text in rows}
    for i in sorted(split):
        for k in range(len(split[i]) - size + 1):
            first.setdefault(tuple(split[i][k : k + size]), i)
    for i, words in split.items():
        gone = {k + j for k in range(len(words) - size + 1) if first[tuple(words[k : k + size])] < i for j in range(size)}
        yield i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)


def test_removes_what_earlier_documents_have(spark):
    rows = odd_documents()
    found = {tuple(r) for r in remove_repeats(frame(spark, rows)).select("doc_id", "n_words", "n_removed", "kept_text").collect()}
    expected = set(kept_words(rows, 13))
    assert sum(n for _, _, n, _ in expected) > 400
    assert found == expected


def test_repeats_of_rows_without_or_with_shared_ids(spark):
    text = " ".join(f"v{k}" for k in range(30))
    rows = [(None, text), (4, text), (4, text), (4, None), (9, text + " end"), (9, "other words")]
    found = Counter((r.doc_id, r.n_words, r.n_removed) for r in remove_repeats(frame(spark, rows)).collect())
    assert found == Counter([(None, 30, 0), (4, 30, 0), (4, 30, 0), (4, 0, 0), (9, 31, 30), (9, 2, 0)])


def test_repeats_keep_other_columns(spark):
    df = frame(spark, odd_documents())
    cut = remove_repeats(df, keep_columns=True)
    assert set(cut.columns) == set(df.columns) | {"n_words", "n_removed", "kept_text"}
    assert cut.count() == df.count()


def ngram_set(text):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def expected_groups(rows):
    sets = {i: ngram_set(text) for i, text in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    reached = smallest_reachable(sets, links)
    return {(i, len(sets[i]), reached[i]) for i in sets}


def near_copies(count, edits):
    """A chain of documents, each with one more word changed."""
    words = [f"c{k}" for k in range(200)]
    rows = []
    for k in range(count):
        rows.append((1000 + k, " ".join(words)))
        for j in range(edits):
            words[(k * 37 + j * 61) % 200] = f"e{k}-{j}"
    return rows


def test_links_near_copies(spark):
    rows = odd_documents() + near_copies(30, 2)
    expected = expected_groups(rows)
    assert sum(i != c for i, _, c in expected) > 20
    assert {tuple(r) for r in link_similar(frame(spark, rows)).collect()} == expected


def test_links_near_copies_in_blocks_of_any_size(spark):
    rows = near_copies(40, 3)
    assert {tuple(r) for r in link_similar(frame(spark, rows), block=1500).collect()} == expected_groups(rows)


def test_links_nothing_in_empty_tables(spark):
    empty = frame(spark, [])
    assert link_similar(empty).count() == 0
    assert remove_repeats(empty).count() == 0
    assert drop_boilerplate(empty.withColumn("source", F.lit("s"))).count() == 0


def test_drops_lines_that_many_pages_of_a_site_hold(spark):
    rows = [(k, f"Menu\n page {k}\n\nfooter  ") for k in range(60)] + [(100, None), (101, "")]
    rows += [(200 + k, f"Menu\nother {k}") for k in range(10)]
    pages = frame(spark, rows).withColumn("source", F.when(F.col("doc_id") < 200, "large").when(F.col("doc_id") < 205, "small"))
    found = {r.doc_id: (r.text, r.lines_removed) for r in drop_boilerplate(pages).collect()}
    assert all(found[k] == (f" page {k}\n", 2) for k in range(60))
    assert found[100] == (None, 0) and found[101] == ("", 0)
    assert all(found[200 + k] == (f"other {k}", 1) for k in range(10))


def test_drops_lines_of_small_sites_that_several_pages_hold(spark):
    rows = [(k, f"Menu\npage {k}\n{'twice' if k < 2 else k}") for k in range(12)] + [(100 + k, "Menu\nsame") for k in range(2)]
    pages = frame(spark, rows).withColumn("source", F.when(F.col("doc_id") < 100, "small").otherwise("tiny"))
    found = {r.doc_id: (r.text, r.lines_removed) for r in drop_boilerplate(pages).collect()}
    assert all(found[k] == (f"page {k}\n{'twice' if k < 2 else k}", 1) for k in range(12))
    assert found[100] == found[101] == ("Menu\nsame", 0)


def test_reads_text_and_host_of_pages(spark):
    html = "<html><head><title>T</title></head><body><nav>A &amp; B</nav><p>One <b>two</b></p><script>x()</script></body></html>"
    df = spark.createDataFrame([("HTTPS://me@Site.Example:80/a?b", html), (None, None)], "url string, html string")
    rows = df.select(page_host(F.col("url")), page_text(F.col("html"))).collect()
    assert tuple(rows[0]) == ("site.example", "A & B\nOne two")
    assert tuple(rows[1]) == (None, None)


def test_common_ngrams_come_last(spark):
    """Unrelated documents with one passage in common don't meet in one block."""
    passage = np.arange(1, 40, dtype=np.uint64) << np.uint64(20)
    own = np.arange(50, 99, dtype=np.uint64) << np.uint64(40)
    ordered = rare_first(np.concatenate([passage, own]), (passage, np.full(len(passage), 3, np.uint64)))
    assert ordered[: len(own)].tolist() == (own >> np.uint64(3)).tolist()
    rng = random.Random(8)
    shared = " ".join(f"p{k}" for k in range(60))
    rows = [(k, f"{some_text(rng, 40, 10**6)} {shared}") for k in range(60)]
    names, levels = common_ngrams(frame(spark, rows).select("doc_id", "text"), 5)
    assert len(names) == 56 and set(levels.tolist()) == {4}


def test_counts_common_ngrams_in_all_documents(spark):
    """Most documents are unrelated; those with the passage count wherever they are."""
    rng = random.Random(9)
    shared = " ".join(f"p{k}" for k in range(30))
    rows = [(k, some_text(rng, 12, 10**6)) for k in range(9000)] + [(9000 + k, f"{some_text(rng, 9, 10**6)} {shared}") for k in range(40)]
    names, _ = common_ngrams(frame(spark, rows).select("doc_id", "text"), 5)
    assert len(names) == 26


def test_counts_common_ngrams_across_tasks(spark):
    """Each task sees the passage once, and only all of them together see it often."""
    rng = random.Random(10)
    shared = " ".join(f"p{k}" for k in range(30))
    texts = frame(spark, [(k, f"{some_text(rng, 9, 10**6)} {shared}") for k in range(8)]).select("doc_id", "text")
    names, levels = common_ngrams(texts.repartitionByRange(8, "doc_id"), 5)
    assert len(names) == 26 and set(levels.tolist()) == {2}


def test_partners_share_a_first_cell():
    """Sets at the threshold, the smaller one part of the larger or both of one size."""
    rng = np.random.default_rng(4)
    nothing = (np.zeros(0, np.uint64), np.zeros(0, np.uint8))
    for n in [*range(3, 130), 500, 1023, 1024, 3000]:
        for _ in range(5):
            values = rng.integers(0, 1 << 63, 2 * n).astype(np.uint64) << np.uint64(1)
            equal = n // 7
            for a, b in [(values[:n], values[: 4 * n // 3]), (values[:n], values[equal : n + equal])]:
                found = [first_cells(rare_first(np.sort(x), nothing), 75) for x in (a, b)]
                assert len(np.intersect1d(*found)), n


def test_unrelated_sets_seldom_share_a_first_cell():
    """Any two of 200 sets have a few n-grams of their own in common."""
    rng = np.random.default_rng(5)
    nothing = (np.zeros(0, np.uint64), np.zeros(0, np.uint8))
    values = rng.integers(0, 1 << 63, 20_000).astype(np.uint64) << np.uint64(1)
    cells = np.concatenate([first_cells(rare_first(np.sort(rng.choice(values, 300, replace=False)), nothing), 75) for _ in range(200)])
    _, times = np.unique(cells, return_counts=True)
    assert times[times > 1].sum() < len(cells) // 10


def test_possible_groups_keep_partners_together():
    """Sets of 90 to 150 n-grams, whose bitmaps have two lengths, and unrelated ones."""
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 150).astype(np.uint64)
    sets = [base[:n] for n in (150, 120, 90)] + [rng.integers(0, 1 << 63, 130).astype(np.uint64) for _ in range(20)]
    ids, sizes = np.arange(len(sets)) + 5, np.array([len(s) for s in sets])
    groups = {(tuple(sorted(found.tolist())), leader) for found, leader in possible_groups(ids, sizes, [bitmap(s) for s in sets], 75)}
    assert groups == {((5, 6), 5), ((6, 7), 6)} or groups == {((5, 6, 7), 5)}


def test_near_copies_meet_as_families(spark):
    """Many copies of two texts that share most cells meet by a few rows, not by one for each copy and cell."""
    words = [f"c{k}" for k in range(300)]
    other = words[:150] + ["edited"] + words[151:]
    rows = [(k, " ".join(words if k % 2 else other)) for k in range(400)]
    found = family_meetings(frame(spark, rows).select("doc_id", "text"), 400 * 296, 5, 75).collect()
    assert sorted(r.doc_id for r in found if r.doc_id is not None) == list(range(400))
    assert 1 <= sum(r.leader is not None for r in found) <= 3
