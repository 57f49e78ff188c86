"""URL rules, benchmark passages, token trees and the trained models."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from freightline.llm import decontamination, pseudo_likelihood, tokens, toxicity, urls
from freightline.llm.hashing import word_hashes
from tests.llm import brute


def test_urls(spark):
    cases = [  # made-up addresses
        (None, "", "", None, "allow"), ("no address", "", "", None, "allow"),
        ("http://A.Example.ORG/en/12?x", "a.example.org", "/en/12", "example.org/en/1", "block"),
        ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org?://x/", "example.org", "", None, "allow"),
        ("https://x.com/de/a#b", "x.com", "/de/a", "com/de/", "block"),
        ("http://casino.net/", "casino.net", "/", None, "block"), ("http://casinos.net/", "casinos.net", "/", None, "allow"),
        ("http://free.net/free", "free.net", "/free", None, "allow"), ("http://free-bets.net", "free-bets.net", "", None, "block")]
    pages = spark.createDataFrame([(i, c[0], "h") for i, c in enumerate(cases)], "page_id long, url string, host string")
    got = urls.filter_urls(pages).orderBy("id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == [c[1:] for c in cases]


def test_decontamination(spark, documents, data_root):
    items = spark.read.parquet(f"{data_root}/sf0.01/benchmark.parquet")
    own = [(r.item_id, brute.shingles(r.text), len(brute.words(r.text))) for r in items.collect()]
    r = random.Random(3)
    text = items.first().text.split()
    edited = text[:-1] + ["changed"]
    extra = [(-1, None), (-2, ""), (-3, " ".join(text[:4])), (-4, "x y z " + " ".join(edited).upper() + " end"),
             (-5, " ".join(r.sample(text, len(text)))), (-6, " ".join(text[1:]))]
    docs = documents.select("doc_id", "text").union(spark.createDataFrame(extra, "doc_id long, text string"))
    owners = Counter(x for _, s, _ in own for x in s)
    weight = lambda shingles: sum(1 / owners.get(x, 1) for x in shingles)
    want = set()
    for d in docs.collect():
        w = brute.words(d.text)
        held = brute.shingles(d.text)
        for item, s, n in own:
            if weight(s & held) >= 0.8 * weight(s) and any(
                    weight(s & x) >= 0.8 * weight(s | x) for i in range(max(1, len(w) - n + 1))
                    for x in [brute.shingles(" ".join(w[i:i + n]))]):
                want.add((d.doc_id, item))
    got = decontamination.find_contamination(docs, items).collect()
    assert {(x.id, x.item) for x in got} == want and len(got) == len(want) and len(want) > 10
    assert {-4, -6} <= {x.id for x in got}
    left = decontamination.drop_contaminated(docs, items)
    assert {x.doc_id for x in left.collect()} == {x.doc_id for x in docs.collect()} - {d for d, _ in want}


def test_item_whose_halves_changed_places(spark):
    item = [f"w{i}" for i in range(50)]
    filler = [f"x{i}" for i in range(80)]
    docs = spark.createDataFrame([(1, " ".join(filler[:40] + item[25:] + item[:25] + filler[40:])), (2, " ".join(filler))],
                                 "doc_id long, text string")
    benchmark = spark.createDataFrame([("a", " ".join(item))], "item_id string, text string")
    got = decontamination.find_contamination(docs, benchmark).collect()
    assert [(r.id, r.start, round(r.similarity, 2)) for r in got] == [(1, 40, 0.84)]


def test_token_tree_equals_new_count(spark, documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    count = lambda s: len(tokens._encoder(open(path, "rb").read()).encode_ordinary(s))
    r = random.Random(1)
    texts = [x.text for x in documents.limit(25).collect()] + ["", "a", "   ", "x" * 3000, "a b\n\n c  \t d " * 200]
    for text in texts:
        tree = tokens.TokenTree(text, count)
        assert tree.total == count(text)
        for _ in range(12):
            a, b = sorted((r.randint(0, len(text)), r.randint(0, len(text))))
            b, new = min(b, a + r.choice((0, 1, 5, 2000))), r.choice(("", " ", "new words", "\n\n", "é😀 x "))
            text = text[:a] + new + text[b:]
            tree.edit(a, b, new)
            assert "".join(tree.parts) == text and tree.total == count(text)
    long = "some words and a number 4111 here\n" * 3000
    tree = tokens.TokenTree(long, count)
    segments, parts = tree.encoded, list(tree.parts)
    tree.edit(50_000, 50_003, "new")
    tree.edit(90_000, 90_900, "")
    assert tree.encoded - segments <= 4 and sum(a is not b for a, b in zip(parts, tree.parts)) <= 6
    assert tree.total == count("".join(tree.parts)) and len(parts) > 100
    got = tokens.token_counts(documents, path).collect()
    for x in random.Random(2).sample(got, 40):
        text = documents.filter(F.col("doc_id") == x.id).first().text
        new = tokens.PERSONAL.sub(lambda m: f"<{m.lastgroup}>", text)
        assert (x.n_tokens, x.n_tokens_after) == (count(text), count(new))


def test_toxicity_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    got = toxicity.toxicity_job(spark, folder).filter("held_out").join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").select("score", "toxic").toPandas()
    bad, good = got.score[got.toxic == 1].to_numpy(), got.score[got.toxic == 0].to_numpy()
    assert (bad[:, None] > good).mean() > 0.95
    assert (bad >= 0.5).mean() > 0.75 and (good >= 0.5).mean() < 0.02


@pytest.mark.parametrize("texts", [[], [None, "", "one word", "idiot"]])
def test_scores_of_odd_texts(spark, texts):
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    got = toxicity.score_toxicity(docs, labels).collect()
    assert [r.score for r in got] == [0.5] * len(texts)
    assert [r.n_words for r in pseudo_likelihood.score_documents(docs).orderBy("id").collect()] == [0, 0, 2, 1][:len(texts)]


def test_pseudo_likelihood_prefers_real_order(spark, documents):
    real = documents.filter("lang = 'en' and n_chars > 1000").select("doc_id", "text")
    frequent = pseudo_likelihood.frequent_words(real)
    model = frequent, pseudo_likelihood.train(real, frequent)
    words = F.split("text", "[ \n]+")
    by_chance = real.select("doc_id", F.array_join(F.transform(F.array_sort(F.transform(
        words, lambda w, i: F.struct(F.xxhash64(i).alias("h"), w.alias("w")))), lambda x: x["w"]), " ").alias("text"))
    counts = pseudo_likelihood.word_counts(real)
    mean = lambda df: {r.id: r["mean"] for r in pseudo_likelihood.score_documents(df, model=model, counts=counts).collect()}
    a, b = mean(real), mean(by_chance)
    assert np.mean([a[i] >= b[i] for i in a]) > 0.6
    # Better than equal chances for all classes, with each word's share of its class as it is.
    known, seen = set(frequent.tolist()), {r.word % 2**64: r.n for r in counts.collect()}
    group = lambda h: (h >> 40) % pseudo_likelihood.OTHER
    total = Counter()
    for h, n in seen.items():
        total[group(h)] += (n + 1) * (h not in known)
    share = lambda h: 0 if h in known else np.log((seen[h] + 1) / (total[group(h)] + 1))
    texts = {r.doc_id: word_hashes(pa.array([r.text]), lower=True).hashes.tolist() for r in real.collect()}
    assert np.mean([a[i] - np.mean([share(h) for h in w]) for i, w in texts.items()]) > -np.log(pseudo_likelihood.CLASSES)


def test_every_word_has_its_own_probability(spark):
    """Words of one class differ by how often the corpus has them."""
    hashes = word_hashes(pa.array([" ".join(f"w{i}" for i in range(3000))])).hashes
    one, two, new = np.flatnonzero((hashes >> np.uint64(40)) % np.uint64(pseudo_likelihood.OTHER) == 0)[:3]
    common = " ".join(f"common{i} common{i}" for i in range(pseudo_likelihood.FREQUENT)) + " "
    corpus = spark.createDataFrame([(common * 9 + f"w{one} " * 7 + f"w{two}",)], "text string")
    frequent = pseudo_likelihood.frequent_words(corpus)
    docs = spark.createDataFrame([(i, f"common1 w{w} common2") for i, w in enumerate((one, two, new))], "doc_id long, text string")
    got = pseudo_likelihood.score_documents(docs, model=(frequent, pseudo_likelihood.train(corpus, frequent)),
                                            counts=pseudo_likelihood.word_counts(corpus)).orderBy("id").collect()
    a, b, c = (r.log_likelihood for r in got)
    assert np.allclose([a - b, b - c], np.log([8 / 2, 2 / 1]))


def test_scores_do_not_depend_on_the_layout(spark, documents, monkeypatch):
    monkeypatch.setattr(pseudo_likelihood, "SHARD_WORDS", 20_000)  # several shards also for few documents
    docs = documents.select("doc_id", "text")
    docs = docs.union(docs.limit(5)).union(spark.createDataFrame([(-1, None), (-2, "word " * 100_000)], docs.schema))
    a, b = ({(r.id, r.n_words): r["mean"] for r in pseudo_likelihood.score_documents(docs.repartition(n)).collect()} for n in (2, 7))
    assert a.keys() == b.keys() and a[-1, 0] is None
    assert all(abs(a[i] - b[i]) < 1e-4 for i in a if a[i] is not None)
