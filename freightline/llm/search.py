"""Ranked lexical search: the best documents for each item of a query set.

Each task indexes a shard of documents.  A posting list holds a term's documents in
order, with a sparse table that names the document of highest impact in any stretch
of the list at once.  Search goes best first over intervals of documents: the sum of
its terms' highest impacts bounds what any document in an interval can score.  The
interval with the highest bound is split at its document of highest impact, which is
scored exactly.  The search ends when no bound reaches the worst of the best scores
found.  All intervals that are open at once are handled together in numpy.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightline.llm.hashing import pieces, word_hashes
from freightline.sources.sinks import keep

#: Characters of query items searched in one pass over the corpus.
QUERY_CHARS = 20_000_000
#: Postings that a task indexes at once.
SHARD_POSTINGS = 1_000_000
#: Intervals split at once.
_SPLITS = 128


@dataclass
class Queries:
    """Items of one pass: item i has terms[offsets[i]:offsets[i + 1]], numbers into ``hashes``."""

    ids: pa.Array
    hashes: np.ndarray
    terms: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    n_docs: int = 0
    n_words: int = 0


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct terms of each item, as hashes."""
    for piece in pieces(batches):
        words = word_hashes(piece.column("text"), lower=True, plain=True)
        terms = [np.unique(words.hashes[a:b]).view(np.int64) for a, b in zip(words.offsets, words.offsets[1:])]
        yield pa.RecordBatch.from_arrays([piece.column("id"), pa.array(terms, pa.list_(pa.int64()))],
                                         names=["id", "terms"])


def _matches(queries):
    """Per document: its number of terms, and the query terms that it holds with their counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = queries.value.hashes
        for piece in pieces(batches):
            words = word_hashes(piece.column("text"), lower=True, plain=True)
            at = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
            hit = known[at] == words.hashes
            both, counts = np.unique(words.rows()[hit] * len(known) + at[hit], return_counts=True)
            row, term = np.divmod(both, len(known))
            offsets = pa.array(np.searchsorted(row, np.arange(len(piece) + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), pa.array(np.diff(words.offsets)),
                 pa.ListArray.from_arrays(offsets, pa.array(term, pa.int32())),
                 pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int32()))],
                names=["id", "n_terms", "terms", "counts"])
    return run


class Shard:
    """Posting lists over documents 0, 1, 2 ..., with range-maximum tables.

    All lists lie behind one another, sorted by term and document, so a place in any
    list is found by one binary search for term * documents + document.
    """

    def __init__(self, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, n_docs: int):
        self.n_docs = n_docs
        key = term.astype(np.int64) * n_docs + doc
        order = np.argsort(key)
        self.key, self.doc, self.impact = key[order], doc[order], impact[order]
        longest = int(np.bincount(term).max(initial=1))
        self.best = [np.arange(len(key), dtype=np.int32)]  # place of the first maximum of 1, 2, 4 ... postings
        while 2 << (len(self.best) - 1) <= longest:
            last, reach = self.best[-1], 1 << (len(self.best) - 1)
            a, b = last[:-reach], last[reach:]
            self.best.append(np.where(self.impact[b] > self.impact[a], b, a))

    def highest(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """The place of the first maximum in each stretch start:stop, which isn't empty."""
        level = np.frexp((stop - start).astype(float))[1] - 1
        out = np.empty(len(start), np.int64)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            a, b = self.best[k][start[at]], self.best[k][stop[at] - (1 << k)]
            out[at] = np.where(self.impact[b] > self.impact[a], b, a)
        return out

    def bounds(self, terms: np.ndarray, weights: np.ndarray, low: np.ndarray,
               high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What documents low to high can score at most, and the one to split at."""
        base = terms[None, :] * self.n_docs
        start, stop = np.searchsorted(self.key, base + low[:, None]), np.searchsorted(self.key, base + high[:, None])
        value, split = np.zeros(start.shape, np.int64), np.zeros(start.shape, np.int64)
        some = stop > start
        top = self.highest(start[some], stop[some])
        value[some], split[some] = self.impact[top], self.doc[top]
        value *= weights
        return value.sum(1), split[np.arange(len(low)), value.argmax(1)]

    def scores(self, terms: np.ndarray, weights: np.ndarray, docs: np.ndarray) -> np.ndarray:
        want = terms[None, :] * self.n_docs + docs[:, None]
        at = np.minimum(np.searchsorted(self.key, want), len(self.key) - 1)
        return (np.where(self.key[at] == want, self.impact[at], 0) * weights).sum(1)

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k documents of highest score above 0, equal scores by document, and the scores."""
        found, score = np.zeros(0, np.int64), np.zeros(0, np.int64)
        low, high = np.zeros(1, np.int64), np.full(1, self.n_docs)
        bound, split = self.bounds(terms, weights, low, high)
        while True:
            least, last = (score[-1], found[-1]) if len(found) == k else (0, -1)
            able = (bound > least) | ((bound == least) & (low < last))
            low, high, bound, split = low[able], high[able], bound[able], split[able]
            if not len(low):
                return found, score
            next_ones = np.lexsort((low, -bound))
            now, later = next_ones[:_SPLITS], next_ones[_SPLITS:]
            at = split[now]
            found, score = np.append(found, at), np.append(score, self.scores(terms, weights, at))
            order = np.lexsort((found, -score))[:k]
            found, score = found[order], score[order]
            lows, highs = np.concatenate([low[now], at + 1]), np.concatenate([at, high[now]])
            some = lows < highs
            lows, highs = lows[some], highs[some]
            new_bound, new_split = self.bounds(terms, weights, lows, highs)
            low, high = np.append(low[later], lows), np.append(high[later], highs)
            bound, split = np.append(bound[later], new_bound), np.append(split[later], new_split)


def _search(queries, k: int, postings: int):
    """Tasks over matches: the k best documents of each shard for each item."""
    def shard(table: pa.Table) -> pa.RecordBatch:
        q = queries.value
        table = table.take(pc.sort_indices(table, [("id", "ascending")])).combine_chunks()  # NULL last
        n = table.column("n_terms").to_numpy()
        lists = table.column("terms").combine_chunks()
        doc = np.repeat(np.arange(len(table)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
        term = lists.flatten().to_numpy()
        count = table.column("counts").combine_chunks().flatten().to_numpy().astype(np.int64)
        length = 10 + 90 * n * q.n_docs // q.n_words
        index = Shard(doc, term, 1_000_000_000 * count // (1000 * count + 8 * length[doc]), len(table))
        items, docs, scores = [], [], []
        for i, (a, b) in enumerate(zip(q.offsets, q.offsets[1:])):
            terms = q.terms[a:b]
            found, score = index.search(terms, q.weights[terms], k) if b > a else ([], [])
            items.append(np.full(len(found), i))
            docs.append(found)
            scores.append(score)
        items, docs, scores = (np.concatenate(x).astype(np.int64) for x in (items, docs, scores))
        return pa.RecordBatch.from_arrays(
            [pa.array(items), q.ids.take(pa.array(items)), table.column("id").combine_chunks().take(pa.array(docs)),
             pa.array(scores)], names=["item", "item_id", "id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                part = part.filter(pc.greater(pc.list_value_length(part.column("terms")), 0))
                held.append(part)
                size += len(part.column("terms").flatten())
                if size >= postings:
                    yield shard(pa.Table.from_batches(held))
                    held, size = [], 0
        if size:
            yield shard(pa.Table.from_batches(held))
    return run


def search(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
           item_id_col: str = "item_id", item_text_col: str = "text",
           shard_postings: int = SHARD_POSTINGS) -> DataFrame:
    """The k best documents for each item: item_id, rank, id and score.

    Terms are runs of ASCII letters, digits and characters beyond ASCII, with A-Z
    lower-cased.  A document scores the more, the rarer the item's terms in it, the
    more often they occur and the shorter it is; scores are whole numbers, so every
    run gives the same.  Documents without a term of the item are left out; equal
    scores rank by id, a NULL id last.  Repeated rows are documents, or items, of their own.

    ``items`` may be of any size: each QUERY_CHARS characters of them take one pass
    over ``docs``, and only the term hashes of one pass are held by the driver.
    """
    kind, item_kind = docs.schema[id_col].dataType.simpleString(), items.schema[item_id_col].dataType.simpleString()
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    asked = items.select(F.col(item_id_col).alias("id"), F.col(item_text_col).alias("text"))
    passes = 1 + (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_CHARS
    best = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    out = spark.createDataFrame([], f"item_id {item_kind}, rank int, id {kind}, score long")
    for n in range(passes):
        table = (asked.filter(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == n)
                 .mapInArrow(_item_terms, f"id {item_kind}, terms array<long>").toArrow().combine_chunks())
        lists = pa.concat_arrays(table.column("terms").chunks) if len(table) else pa.array([], pa.list_(pa.int64()))
        hashes, terms = np.unique(lists.flatten().to_numpy().view(np.uint64), return_inverse=True)
        if not len(hashes):
            continue
        sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
        queries = Queries(pa.concat_arrays(table.column("id").chunks), hashes, terms, np.append(0, np.cumsum(sizes)))
        matches = keep(texts.mapInArrow(_matches(spark.sparkContext.broadcast(queries)),
                                        f"id {kind}, n_terms long, terms array<int>, counts array<int>"), "matches")
        total = matches.filter("n_terms > 0").agg(F.count("*"), F.sum("n_terms")).first()
        queries.n_docs, queries.n_words = total[0], total[1] or 0
        holders = np.zeros(len(hashes), np.int64)
        for term, count in matches.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holders[term] = count
        queries.weights = np.array([math.floor(1000 * math.log((2 * queries.n_docs + 2) / (2 * h + 1)))
                                    for h in holders.tolist()], np.int64)
        found = matches.mapInArrow(_search(spark.sparkContext.broadcast(queries), k, shard_postings),
                                   f"item long, item_id {item_kind}, id {kind}, score long")
        out = out.unionByName(found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
                              .drop("item"))
    return out


def benchmark_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that most resemble each benchmark item by their terms."""
    found = search(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                   spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.withColumnRenamed("id", "doc_id")
