"""Substring and near-duplicate removal against plain Python versions."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from freightline.llm import decontamination, near_duplicates, substrings
from tests.llm import brute


@pytest.fixture(scope="module")
def copies(spark):
    """Made-up texts: shared passages, edited copies, a chain of small edits, odd rows."""
    r = random.Random(5)
    word = lambda: "".join(r.choice("abcdé") for _ in range(r.randint(1, 6)))
    base = [word() for _ in range(300)]
    texts = [None, "", " \n", "one", "One", "one two", "a " * 100, "a " * 25]
    for _ in range(60):
        a, b = sorted(r.sample(range(300), 2))
        texts.append(" ".join([word() for _ in range(r.randint(0, 40))] + base[a:b] + [word()]))
    chain = list(base)
    for _ in range(25):
        chain[r.randrange(300)] = word()
        chain[r.randrange(300)] = word()
        texts += [" \t".join(chain)] * r.choice((1, 1, 2))
    for _ in range(60):
        near = list(base)
        for _ in range(r.randint(1, 6)):
            near[r.randrange(300)] = word()
        texts.append(" ".join(near).upper() if r.random() < 0.1 else " ".join(near))
    ids = r.sample(range(1000), len(texts))
    return spark.createDataFrame([(i, t, "s", 7) for i, t in zip(ids, texts)],
                                 "doc_id long, text string, id string, spans int").repartition(5)


def test_substrings(spark, copies, documents, tmp_path):
    for i, docs in enumerate((copies, documents, documents.limit(0))):
        docs.write.parquet(f"{tmp_path}/{i}/documents.parquet")
        got = {r.doc_id: tuple(r)[1:] for r in substrings.substring_dedup_job(spark, f"{tmp_path}/{i}").collect()}
        assert got == brute.substring_dedup([(r.doc_id, r.text) for r in docs.collect()])


def test_substrings_of_repeated_rows_and_null_ids(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(2, text), (2, text), (None, text), (None, None)], "doc_id long, text string")
    got = sorted((r.id or -1, r.n_removed) for r in substrings.remove_duplicates(docs).collect())
    assert got == [(-1, 0), (-1, 30), (2, 0), (2, 0)]


def test_texts_without_an_id_of_their_own_lose_only_their_duplicates(spark, monkeypatch):
    text = lambda c, n: " ".join(f"{c}{i}" for i in range(n))
    shared, rows = text("s", 30), []
    for i in (None, 5):  # two texts for each id: one holds a passage of document 1, one is all its own
        rows += [(i, f"{text(f'a{i}', 9)} {shared} {text(f'b{i}', 9)}", 30), (i, text(f"own{i}", 60), 0)]
    docs = spark.createDataFrame([(1, shared, 0), *rows], "doc_id long, text string, want long").repartition(3)
    for common in (5000, 0):  # with and without dealing every block by its whole hash
        monkeypatch.setattr(substrings, "_COMMON", common)
        got = substrings.remove_duplicates(docs).select("id", "n_words", "n_removed").collect()
        assert sorted(map(str, map(tuple, got))) == sorted(str((i, len(t.split()), n)) for i, t, n in [(1, shared, 0), *rows])


def test_common_sequences_are_dealt_by_whole_blocks(spark, monkeypatch):
    """Made-up texts: one sequence in all of them, which goes on differently or as in one other text."""
    start = " ".join(f"s{i}" for i in range(12))
    docs = [(i, f"{start} " + " ".join(f"w{i // 2}x{k}" for k in range(30))) for i in range(400)]
    monkeypatch.setattr(substrings, "_COMMON", 10)
    table = spark.createDataFrame(docs, "id long, text string").repartition(4)
    assert len(substrings._common_keys(table, substrings.BLOCK))
    got = substrings.remove_duplicates(table, "id").collect()
    want = brute.substring_dedup(docs)
    assert {r.id: (r.n_words, r.n_removed) for r in got} == {i: w[:2] for i, w in want.items()}


def test_near_duplicates(spark, copies, documents, tmp_path):
    for i, docs in enumerate((copies, documents, documents.limit(0))):
        docs.write.parquet(f"{tmp_path}/{i}/documents.parquet")
        got = near_duplicates.near_duplicates_job(spark, f"{tmp_path}/{i}").collect()
        want = brute.near_groups([(r.doc_id, r.text) for r in docs.collect()])
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want and len(got) == len(want)
        assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_similarity_is_a_setting(spark, copies):
    rows = [(r.doc_id, r.text) for r in copies.collect()]
    found = {}
    for percent in (80, 85):
        got = near_duplicates.near_duplicate_groups(copies, percent=percent).collect()
        found[percent] = {r.id: (r.n_shingles, r.component) for r in got}
        assert found[percent] == brute.near_groups(rows, percent)
        assert 2 * (1 - (percent / 100) ** near_duplicates.ROWS) ** near_duplicates.half_bands(percent) < 1 / 6700
    assert found[80] != found[85]


def test_corpus_drops_near_copies_from_80_percent_on(spark):
    words = [f"w{i}" for i in range(104)]
    near = words[:30] + ["x"] + words[31:60] + ["y"] + words[61:]  # shares 90 of 110 shingles
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(near))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()] == [1]


def test_one_row_of_each_group_stays(spark):
    text = "one two three four five six"
    rows = [(4, text, 1), (3, text, 2), (3, text, 2), (None, text, 3), (7, None, 4), (None, None, 5), (8, "", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component int")
    got = near_duplicates.drop_near_duplicates(docs)
    assert got.columns == docs.columns
    assert sorted(r.component for r in got.collect()) == [2, 4, 5, 6]


def test_different_texts_stay_whatever_their_ids(spark):
    text = lambda c: " ".join(f"{c}{i}" for i in range(30))
    rows = [(None, text("a")), (None, text("b")), (None, text("b")), (5, text("c")), (5, text("d")), (6, text("d"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in near_duplicates.drop_near_duplicates(docs).collect()]
    assert sorted(got, key=lambda r: r[1]) == [rows[0], rows[1], rows[3], rows[4]]
    benchmark = spark.createDataFrame([("x", text("a")), ("y", text("c"))], "item_id string, text string")
    left = decontamination.drop_contaminated(docs, benchmark).collect()
    assert sorted((tuple(r) for r in left), key=lambda r: (r[1], r[0] or 0)) == [rows[1], rows[2], rows[4], rows[5]]
