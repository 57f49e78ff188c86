"""Language-model scores by masked pseudo-likelihood.

Every word is predicted from the two words on either side by a small neural
network, and the log-probabilities of a document's words add up to its score.
The network's vocabulary is the most frequent words of the whole corpus; all
others share a fixed number of hashed classes.  A word's probability is that of
its class times its share of the class, from counts of all words of the corpus.

Training predicts every word of all documents once.  Texts are dealt to shards of
about equal size by their digest, so the result does not depend on how the table is
laid out.  Each shard improves the network on its texts with numpy, and Spark
averages the parameters, weighted by words.  So what is gathered grows with the
corpus, while the network stays small enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightline.llm.hashing import Words, all_word_hashes, pieces, word_hashes
from freightline.sources.sinks import keep

#: Classes for frequent words and for all others, and one for beyond the text.
FREQUENT, OTHER = 96, 32
CLASSES = FREQUENT + OTHER
HIDDEN = 16
AROUND = (-2, -1, 1, 2)
#: Passes of averaging; each predicts every second word, the first pass the others than the second.
ROUNDS = 2
#: Words that train one copy of the network before the copies are averaged.
SHARD_WORDS = 2_000_000
RATE = 0.5
#: Words scored at once, words in a training step, and rows in one matrix product.
_AT_ONCE, _STEP, _ROWS = 1024, 240, 64
#: Bytes of text whose distinct words are looked up together in the counts.
_PIECE = 8 << 20

_SHAPES = ((len(AROUND) * (CLASSES + 1), HIDDEN), (HIDDEN,), (HIDDEN, CLASSES), (CLASSES,))
_LAYER = np.arange(len(AROUND)) * (CLASSES + 1)
_CELLS = np.arange(_SHAPES[0][0] * HIDDEN).reshape(_SHAPES[0])
_ONES = np.ones(CLASSES, np.float32)


def _unpack(flat: np.ndarray) -> list[np.ndarray]:
    cuts = np.cumsum([int(np.prod(s)) for s in _SHAPES])[:-1]
    return [x.reshape(s) for x, s in zip(np.split(flat.astype(np.float32), cuts), _SHAPES)]


def _classes(words: Words, frequent: np.ndarray) -> np.ndarray:
    """Class of every word; ``frequent`` is sorted."""
    out = FREQUENT + (words.hashes >> np.uint64(40)).astype(np.int64) % OTHER
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, words.hashes), len(frequent) - 1)
        known = frequent[at] == words.hashes
        out[known] = at[known]
    return out


class _Line:
    """Texts side by side, with places of a class of their own between them."""

    def __init__(self, classes: np.ndarray, offsets: np.ndarray):
        gap = max(AROUND)
        self.places = np.arange(len(classes)) + gap * np.repeat(np.arange(1, len(offsets)), np.diff(offsets))
        self.classes = np.full(len(classes) + gap * len(offsets), CLASSES, np.uint8)
        self.classes[self.places] = classes

    def around(self, at: np.ndarray) -> np.ndarray:
        """Rows of the network's first layer for the words around those numbered ``at``."""
        return self.classes[self.places[at][:, None] + np.array(AROUND)] + _LAYER


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` in products so small that BLAS starts no threads, which would take the cores of other tasks."""
    out = np.empty((len(a), b.shape[1]), a.dtype)
    whole = len(a) - len(a) % _ROWS
    np.matmul(a[:whole].reshape(-1, _ROWS, a.shape[1]), b, out=out[:whole].reshape(-1, _ROWS, b.shape[1]))
    np.matmul(a[whole:], b, out=out[whole:])
    return out


def _forward(net: list[np.ndarray], context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hidden values and scores of all classes, none above 0."""
    near = net[0].take(context.T, axis=0)
    hidden = np.tanh(near[0] + near[1] + near[2] + near[3] + net[1])
    out = _product(hidden, net[2])
    out += net[3]
    # Hidden values lie between -1 and 1, which bounds all scores at once; each row's best is only
    # looked for where the bound may lie so far above it that nothing would be left of the row.
    reach = np.abs(net[2]).sum(axis=0)
    top = (net[3] + reach).max()
    out -= top if top - (net[3] - reach).max() < 60 else out.max(axis=1, keepdims=True)
    return hidden, out


def _log_probability(net: list[np.ndarray], context: np.ndarray, target: np.ndarray) -> np.ndarray:
    out = _forward(net, context)[1]
    own = out[np.arange(len(target)), target]
    return own - np.log(np.exp(out, out=out) @ _ONES)


def _learn(net: list[np.ndarray], context: np.ndarray, target: np.ndarray) -> None:
    """One step of gradient descent on a batch."""
    hidden, out = _forward(net, context)
    wrong = np.exp(out, out=out)
    wrong *= (RATE / len(target) / (wrong @ _ONES))[:, None]
    wrong[np.arange(len(target)), target] -= RATE / len(target)
    back = (wrong @ net[2].T) * (1 - hidden ** 2)
    net[2] -= hidden.T @ wrong
    net[3] -= wrong.sum(axis=0)
    net[1] -= back.sum(axis=0)
    back *= 4
    change = np.bincount(_CELLS.take(context.T, axis=0).ravel(), np.tile(back.ravel(), len(AROUND)), net[0].size)
    net[0] -= change.reshape(net[0].shape)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        word, n = np.unique(word_hashes(piece.column("text"), lower=True).hashes, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], names=["word", "n"])


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n): the hash of every word of the documents and how often it occurs."""
    return keep(docs.select(F.col(text_col).alias("text")).mapInArrow(_count, "word long, n long")
                .groupBy("word").agg(F.sum("n").alias("n")))


def _most_frequent(counts: DataFrame) -> np.ndarray:
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
    return np.sort(np.array([r.word for r in top], np.int64).view(np.uint64))


def frequent_words(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Hashes of the most frequent words of all documents, sorted; ties go by hash."""
    return _most_frequent(word_counts(docs, text_col))


def _log_shares(words: DataFrame, counts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """``words`` with log_share, the logarithm of each word's share of its hashed class.

    Every count is raised by one, and one more stands for all words that the
    counts lack, so that none has a probability of zero.
    """
    group = F.shiftrightunsigned("word", 40) % OTHER
    known = frequent.view(np.int64).tolist()
    totals = (counts.filter(~F.col("word").isin(known)).groupBy(group.alias("group"))
              .agg((F.sum("n") + F.count("*")).alias("total")))
    part = (F.coalesce("n", F.lit(0)) + 1) / (F.coalesce("total", F.lit(0)) + 1)
    return (words.join(counts, "word", "left").withColumn("group", group)
            .join(F.broadcast(totals), "group", "left").withColumn("log_share", F.log(part)))


def _code(frequent: np.ndarray):
    """Tasks over texts: the classes of each text's words, a byte for each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            words = word_hashes(piece.column("text"), lower=True)
            data = _classes(words, frequent).astype(np.uint8)
            classes = pa.Array.from_buffers(pa.binary(), len(piece), [
                None, pa.py_buffer(words.offsets.astype(np.int32)), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([piece.column("digest"), pa.array(np.diff(words.offsets)), classes],
                                             names=["digest", "n", "classes"])
    return run


def train(docs: DataFrame, frequent: np.ndarray, text_col: str = "text") -> np.ndarray:
    """Parameters of the network, averaged over all shards in each round."""
    # All columns take part in the digest, so copies of a text spread over the shards.
    digest = F.xxhash64(text_col, *[c for c in docs.columns if c != text_col])
    coded = keep(docs.select(digest.alias("digest"), F.col(text_col).alias("text"))
                 .mapInArrow(_code(frequent), "digest long, n long, classes binary").filter("n > 0"))
    shards = 1 + (coded.agg(F.sum("n")).first()[0] or 0) // SHARD_WORDS
    dealt = (coded.repartitionById(shards, F.pmod("digest", F.lit(shards)).cast("int"))
             .sortWithinPartitions("digest", "classes").select("classes"))
    size = sum(int(np.prod(s)) for s in _SHAPES)
    flat = np.random.default_rng(0).normal(0, 0.1, size).astype(np.float32)
    for turn in range(ROUNDS):
        sent = docs.sparkSession.sparkContext.broadcast((flat, turn))

        def improve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            start, skip = sent.value
            net, seen = _unpack(start.copy()), 0
            for piece in pieces(batches, "classes"):
                texts = piece.column("classes")
                bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
                classes = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
                line = _Line(classes, bounds)
                order = np.random.default_rng(skip).permutation(np.arange(skip, len(classes), ROUNDS))
                for i in range(0, len(order), _STEP):
                    at = order[i:i + _STEP]
                    _learn(net, line.around(at), classes[at])
                seen += len(order)
            if seen:
                values = np.concatenate([x.ravel() for x in net]).astype(np.float64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(size)), pa.array(values * seen), pa.array(np.full(size, float(seen)))],
                    names=["place", "value", "weight"])

        mean = (dealt.mapInArrow(improve, "place long, value double, weight double").groupBy("place")
                .agg((F.sum("value") / F.sum("weight")).alias("value")).orderBy("place").toArrow())
        if len(mean):
            flat = mean.column("value").to_numpy().astype(np.float32)
    return flat


def _add_shares(docs: pa.Table, words: pa.Table) -> pa.Table:
    """The documents of a piece, with the shares of their words added to their scores."""
    share = np.zeros(len(words))
    share[words.column("place").to_numpy()] = words.column("log_share").to_numpy()
    places = docs.column("places")
    rows = np.repeat(np.arange(len(docs)), pc.list_value_length(places).to_numpy())
    more = np.bincount(rows, share[pc.list_flatten(places).to_numpy()], len(docs))
    return pa.table([docs.column("id"), docs.column("n_words"), pa.array(docs.column("log_likelihood").to_numpy() + more)],
                    names=["id", "n_words", "log_likelihood"])


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    model: tuple[np.ndarray, np.ndarray] | None = None, counts: DataFrame | None = None) -> DataFrame:
    """id, n_words, log_likelihood (the sum over all words) and its mean per word.

    ``model`` is (frequent words, parameters) and ``counts`` the result of
    :func:`word_counts`; without them both come from the documents
    themselves.  NULL and empty texts have a sum of 0 and a NULL mean.
    Repeated rows are scored each.
    """
    if counts is None:
        counts = word_counts(docs, text_col)
    if model is None:
        frequent = _most_frequent(counts)
        model = frequent, train(docs, frequent, text_col)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, flat = sent.value
        net, task = _unpack(flat), TaskContext.get().partitionId() << 32
        for number, piece in enumerate(pieces(batches, size=_PIECE)):
            words = all_word_hashes(piece, lower=True)
            classes, logs, rows = _classes(words, known), np.empty(len(words.hashes)), words.rows()
            line = _Line(classes, words.offsets)
            for i in range(0, len(classes), _AT_ONCE):
                at = np.arange(i, min(i + _AT_ONCE, len(classes)))
                logs[at] = _log_probability(net, line.around(at), classes[at])
            rare = classes >= FREQUENT
            distinct, places = np.unique(words.hashes[rare], return_inverse=True)
            bounds = np.searchsorted(rows[rare], np.arange(len(piece) + 1)).astype(np.int32)
            # The first document of a piece brings the words of all.
            brought = np.full(len(piece) + 1, len(distinct), np.int32)
            brought[0] = 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(piece), task + number)), piece.column("id"), pa.array(np.diff(words.offsets)),
                 pa.array(np.bincount(rows, logs, len(piece)).astype(float)),
                 pa.ListArray.from_arrays(bounds, pa.array(places.astype(np.int32))),
                 pa.ListArray.from_arrays(brought, pa.array(distinct.view(np.int64)))],
                names=["piece", "id", "n_words", "log_likelihood", "places", "words"])

    kind = docs.schema[id_col].dataType.simpleString()
    scored = keep(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"piece long, id {kind}, n_words long, log_likelihood double, places array<int>, words array<long>"))
    words = scored.select(F.col("piece").alias("of"), F.posexplode("words").alias("place", "word"))
    shares = _log_shares(words, counts, model[0]).select("of", "place", "log_share")
    return (scored.drop("words").groupBy("piece").cogroup(shares.groupBy("of"))
            .applyInArrow(_add_shares, f"id {kind}, n_words long, log_likelihood double")
            .withColumn("mean", F.try_divide("log_likelihood", "n_words")))


def pseudo_likelihood_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model score of every document, by a network trained on all of them."""
    return score_documents(spark.read.parquet(f"{tables_dir}/documents.parquet")).withColumnRenamed("id", "doc_id")
