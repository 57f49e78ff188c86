"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import random

import pytest

from freightline.llm import search
from tests.llm import brute

COLUMNS = ["item_id", "rank", "id", "score"]


def rows(df):
    return sorted((tuple(r) for r in df.select(*COLUMNS).collect()), key=str)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: common and rare words, many copies that tie, odd rows, one very long text."""
    r = random.Random(9)
    word = lambda: f"w{int(r.paretovariate(0.7))}"
    out = [None, "", "...", "É é E", "W1"] + [" ".join(word() for _ in range(r.randint(1, 60))) for _ in range(900)]
    return out + ["w1 w7 W90-w90"] * 300 + [" ".join(word() for _ in range(60_000))]


@pytest.mark.parametrize("postings", [search.SHARD_POSTINGS, 500])
def test_scores_and_ties(spark, texts, postings):
    docs = [(i * 7 % 2003 if i % 50 else None, t) for i, t in enumerate(texts)]
    items = [(1, "w90 w7 w7"), (1, "w1"), (None, texts[20]), (3, None), (4, "unseen"), (5, ""), (6, "é e"), (7, texts[-1])]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id int, text string, item_id string").repartition(3)
    got = search.search(table, spark.createDataFrame(items, "item_id int, text string"), shard_postings=postings)
    assert rows(got) == sorted(brute.ranked(docs, items), key=str)


def test_several_passes_give_the_same(spark, documents, data_root, monkeypatch):
    items = spark.read.parquet(f"{data_root}/sf0.01/benchmark.parquet")
    once = rows(search.search(documents, items))
    monkeypatch.setattr(search, "QUERY_CHARS", 3000)
    assert rows(search.search(documents, items)) == once
    want = brute.ranked([(r.doc_id, r.text) for r in documents.collect()], [(r.item_id, r.text) for r in items.collect()])
    assert once == sorted(want, key=str)


def test_empty_tables(spark, documents):
    none, items = spark.createDataFrame([], "item_id int, text string"), [(1, "of")]
    assert search.search(documents, none).count() == 0
    assert search.search(documents.limit(0), spark.createDataFrame(items, none.schema)).count() == 0
