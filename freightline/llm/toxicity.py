"""Toxicity by two Kneser-Ney language models, one of toxic and one of ordinary text.

Both are interpolated bigram models over lower-cased words.  A word pair
backs off to its class's own word counts, and these back off to one
distribution that the classes share: in how many different contexts a word
follows.  So a rare expression scores alike in both, and only what one class
really prefers tells them apart.  The classes count contexts too, not
occurrences: a pair counts once for each word that it follows, so copies of a
text add nothing.  A text's evidence is the difference of its
log-likelihoods per word; a small logistic model, fitted on labelled texts
that the language models have not seen, turns it into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightline.llm.hashing import mix, pieces, word_hashes

#: Labelled texts that the models learn from, at most: ordinary and toxic ones.  What is
#: ordinary varies more than what is toxic, so it takes many more texts to know it.
MAX_TRAINING = (40_000, 5_000)
#: Taken off each count; counts of one vanish, which leaves them to the backoff.
DISCOUNT = 1.0
#: A pair has a probability of its own from this many contexts on; rarer ones say more about chance.
MIN_PAIR = 5
#: Differences above this mark an expression as typical of toxic text.
STRONG = 2.5

_NO_WORD = np.uint64(0x5851F42D4C957F2D)


def _pair(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(3) + word, 5)


def _grams(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Text, word, word before it, pair, and triple with the pair before it, of every word."""
    words = word_hashes(texts, lower=True, plain=True)
    before = np.empty_like(words.hashes)
    before[1:] = words.hashes[:-1]
    heads = words.offsets[:-1][np.diff(words.offsets) > 0]
    before[heads] = _NO_WORD
    pair = _pair(before, words.hashes)
    back = np.empty_like(pair)
    back[1:] = pair[:-1]
    back[heads] = _NO_WORD
    return words.rows(), words.hashes, before, pair, mix(back * np.uint64(3) + words.hashes, 6)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word pairs and what stands before them, with the classes that they occur in, each once per piece of input."""
    for piece in pieces(batches):
        row, word, before, _, triple = _grams(piece.column("text"))
        toxic = piece.column("toxic").to_numpy()[row]
        _, first, place = np.unique(triple, return_index=True, return_inverse=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x[first].view(np.int64)) for x in (word, before)]
            + [pa.array((triple[first] >> np.uint64(33)).astype(np.int32))]  # enough to tell the contexts of one pair apart
            + [pa.array(np.bincount(place, toxic == c, len(first)) > 0) for c in (0, 1)],
            names=["word", "before", "context", "in0", "in1"])


class _Model:
    """Lookup tables of both language models."""

    def __init__(self, words: dict[str, np.ndarray], pairs: dict[str, np.ndarray], totals: dict[str, float]):
        order = np.argsort(words["word"].view(np.uint64))
        self.words = words["word"].view(np.uint64)[order]
        shared = (words["contexts"][order] + 0.5) / (totals["contexts"] + 0.5 * totals["words"] + 1)
        self.rare = 0.5 / (totals["contexts"] + 0.5 * totals["words"] + 1)
        counts = [words["n" + c][order].astype(float) for c in ("0", "1")]
        kept = [np.maximum(n - DISCOUNT, 0) for n in counts]
        if not (kept[0].sum() and kept[1].sum()):  # nothing to compare
            kept = [kept[0] + kept[1]] * 2
        # Both classes leave the same share to the backoff, so what neither knows scores alike.
        rest = 1 - sum(k.sum() for k in kept) / max(totals["n0"] + totals["n1"], 1)
        rest = min(max(rest, 1e-3), 1.0)
        self.own = [np.append((1 - rest) * k / max(k.sum(), 1) + rest * shared, rest * self.rare) for k in kept]
        both = lambda name: words[name + "0"][order] + words[name + "1"][order]
        self.left = np.append(1 - both("after") / np.maximum(both("as_before"), 1), 1.0)
        pair = _pair(pairs["before"].view(np.uint64), pairs["word"].view(np.uint64))
        order = np.argsort(pair)
        self.pairs = pair[order]
        self.pair = [np.append(pairs["share" + c][order], 0.0) for c in ("0", "1")]

    @staticmethod
    def _find(keys: np.ndarray, h: np.ndarray) -> np.ndarray:
        """Places of hashes in a table, its length for unknown ones."""
        at = np.searchsorted(keys, h)
        if len(keys):
            at[keys[np.minimum(at, len(keys) - 1)] != h] = len(keys)
        return at

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Per text: mean difference of log-likelihoods, and two measures of its strong expressions."""
        row, word, before, pair, _ = _grams(texts)
        w, b, p = self._find(self.words, word), self._find(self.words, before), self._find(self.pairs, pair)
        plain, toxic = (self.pair[c][p] + np.maximum(self.left[b], 1e-3) * self.own[c][w] for c in (0, 1))
        gain = np.log(toxic) - np.log(plain)
        strong = np.maximum(gain - STRONG, 0)
        n = np.maximum(np.bincount(row, minlength=len(texts)), 1)
        total = lambda x: np.bincount(row, x, len(texts))
        return np.stack([total(gain) / n, total(strong) / n, np.log1p(total(strong))], axis=1)


def _fit_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of standardised features and a constant, by Newton steps with a small penalty."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        h = (x * (p * (1 - p))[:, None]).T @ x + np.eye(len(w)) * 0.1
        w -= np.linalg.solve(h, x.T @ (p - y) + 0.1 * w)
    return w


def held_out(id_col: str):
    """Whether a document is kept from training: a fifth of all, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          max_training: tuple[int, int] = MAX_TRAINING) -> tuple[_Model, np.ndarray]:
    """Language models and the calibration, from labelled documents that are not held out.

    Of several labels of one document the highest counts.  The sample is
    bounded, ``max_training`` ordinary and toxic documents with the smallest id hashes,
    so its ids and the counts that come of it fit the driver.
    """
    known = (labels.filter(~held_out(id_col) & F.col("toxic").isin(0, 1)).groupBy(F.col(id_col).alias("id"))
             .agg(F.max("toxic").cast("int").alias("toxic")).filter("id is not null"))
    some = [known.filter(F.col("toxic") == c).orderBy(F.xxhash64("id"), "id").limit(max_training[c]) for c in (0, 1)]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")) \
                .join(F.broadcast(some[0].unionByName(some[1])), "id") \
                .withColumn("fit", F.crc32(F.col("id").cast("string").cast("binary")) % 5 == 4)
    pairs = (texts.filter("not fit").select("text", "toxic")
             .mapInArrow(_count, "word long, before long, context int, in0 boolean, in1 boolean")
             .repartition("before", "word")  # one shuffle for both groupings
             .groupBy("before", "word", "context").agg(F.max("in0").alias("in0"), F.max("in1").alias("in1"))
             .groupBy("before", "word").agg(F.count_if("in0").alias("n0"), F.count_if("in1").alias("n1"))).cache()
    # Each pair counts for its second word (contexts, n) and for its first (as_before, after).
    counts = ["contexts", "n0", "n1", "as_before0", "as_before1", "after0", "after1"]
    less = [F.greatest(F.col(n) - DISCOUNT, F.lit(0.0)) for n in ("n0", "n1")]
    roles = [("word", [F.lit(1), F.col("n0") > 0, F.col("n1") > 0, *[F.lit(0)] * 4]),
             ("before", [*[F.lit(0)] * 3, F.col("n0"), F.col("n1"), *less])]
    words = (pairs.select(F.inline(F.array(*[F.struct(F.col(w).alias("word"), *[x.cast("double").alias(c) for c, x in zip(
                 counts, values)]) for w, values in roles])))
             .groupBy("word").agg(*[F.sum(c).alias(c) for c in counts])).cache()
    totals = words.agg(F.count_if(F.col("contexts") > 0).alias("words"),
                       *[F.sum(c).alias(c) for c in counts[:3]]).fillna(0).first().asDict()
    shares = (pairs.filter(F.greatest("n0", "n1") >= MIN_PAIR)
              .join(words.select(F.col("word").alias("before"), "as_before0", "as_before1"), "before")
              .select("before", "word", *[(less[c] / F.greatest(F.col(f"as_before{c}"), F.lit(1))).alias(f"share{c}")
                                          for c in (0, 1)]))
    columns = lambda df: {c: v.to_numpy() for c, v in zip(df.columns, df.toArrow().columns)}
    model = _Model(columns(words.filter("n0 + n1 > 1")), columns(shares), totals)
    words.unpersist()
    pairs.unpersist()
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            x = sent.value.evidence(piece.column("text"))
            yield pa.RecordBatch.from_arrays([piece.column("toxic"), *map(pa.array, x.T)], names=["toxic", "a", "b", "c"])

    seen = texts.filter("fit").select("text", "toxic").mapInArrow(features, "toxic int, a double, b double, c double") \
                .orderBy("a", "b", "c", "toxic").toPandas()
    return model, _fit_logistic(seen[["a", "b", "c"]].to_numpy(float), seen["toxic"].to_numpy(float))


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   **settings) -> DataFrame:
    """id, score (0 to 1) and evidence (log-likelihood difference per word) of every text.

    NULL and empty texts have no evidence and get the score of a text that
    is equally likely under both models.  Without labels every score is 0.5.
    """
    sent = docs.sparkSession.sparkContext.broadcast(train(docs, labels, id_col, text_col, **settings))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, weights = sent.value
        for piece in pieces(batches):
            x = model.evidence(piece.column("text"))
            score = 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))
            yield pa.RecordBatch.from_arrays([piece.column("id"), pa.array(score), pa.array(x[:, 0])],
                                             names=["id", "score", "evidence"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")) \
               .mapInArrow(run, f"id {kind}, score double, evidence double")


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones that are not held out."""
    read = lambda name: spark.read.parquet(f"{tables_dir}/{name}.parquet")
    scored = score_toxicity(read("documents"), read("labels")).withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")
