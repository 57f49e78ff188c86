"""Benchmark decontamination: passages of test items inside training documents.

Each benchmark item is compared with windows of its own length.  Windows and
items get SimHash fingerprints of their 5-word shingles; a multi-index over
the eight bytes of a fingerprint finds all items within the Hamming radius,
because two fingerprints that differ in at most 23 bits differ in at most two
bits of some byte.  The weighted similarity of the full shingle sets then
decides.  A shingle weighs less the more items share it.

Only windows that hold enough of an item of their length are fingerprinted,
wherever in the window its shingles lie: any other one is not similar enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightline.llm.hashing import mix, pieces, word_hashes
from freightline.llm.text import text_digest, whole_row

SHINGLE = 5
MIN_SIMILARITY = 0.8
#: Largest number of fingerprint bits in which a window and an item may differ.
RADIUS = 23
#: Items sent to the executors at once; more are handled in further blocks.
BLOCK = 20_000
#: Windows fingerprinted at once.
_AT_ONCE = 1024

_NEAR = np.array([[bin(a ^ b).count("1") <= RADIUS // 8 for b in range(256)] for a in range(256)])


def _fingerprints(h: np.ndarray, weight: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """SimHash of each stretch of shingles that begins at ``heads``."""
    bits = np.unpackbits(mix(h, 7).view(np.uint8).reshape(-1, 8), axis=1).astype(np.float32) * 2 - 1
    return np.packbits(np.add.reduceat(bits * weight[:, None].astype(np.float32), heads) > 0, axis=1)


class _Items:
    """Shingles, weights and fingerprints of one block of benchmark items."""

    def __init__(self, ids: list, texts: list):
        words = word_hashes(pa.array(texts, pa.string()), lower=True)
        size = np.diff(words.offsets)
        at = words.windows(SHINGLE)
        row, h = words.rows()[at], words.ngrams(at, SHINGLE)
        order = np.argsort(h, kind="stable")
        self.ids, self.size = ids, size
        hashes, self.item = h[order], row[order]  # of a stable sort: each shingle's items are in order
        new = np.ones(len(h), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (self.item[1:] != self.item[:-1])
        hashes, self.item = hashes[new], self.item[new]
        self.keys, first = np.unique(hashes, return_index=True)
        self.bounds = np.append(first, len(hashes))
        self.weights = 1 / np.diff(self.bounds)
        self.total = np.bincount(self.item, np.repeat(self.weights, np.diff(self.bounds)), len(ids))
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.keys & np.uint64((1 << 20) - 1)] = True
        self.sets = {int(i): np.unique(h[row == i]) for i in np.unique(row)} if len(ids) < 200 else \
            dict(zip(np.unique(row).tolist(), map(np.unique, np.split(h, np.flatnonzero(np.diff(row)) + 1))))
        whole = np.flatnonzero(size >= SHINGLE)
        prints = _fingerprints(h, self.weigh(h), np.searchsorted(row, whole)) if len(h) else np.zeros((0, 8), np.uint8)
        self.of_size = {int(n): (whole[size[whole] == n], prints[size[whole] == n]) for n in np.unique(size[whole])}

    def find(self, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``h`` of shingles that items have, and their numbers in ``keys``."""
        at = np.flatnonzero(self.maybe[h & np.uint64((1 << 20) - 1)])
        k = np.minimum(np.searchsorted(self.keys, h[at]), max(len(self.keys) - 1, 0))
        hit = self.keys[k] == h[at] if len(self.keys) else np.zeros(0, bool)
        return at[hit], k[hit]

    def weigh(self, h: np.ndarray) -> np.ndarray:
        w = np.ones(len(h))
        at, k = self.find(h)
        w[at] = self.weights[k]
        return w

    def similarity(self, window: np.ndarray, item: int) -> float:
        window, own = np.unique(window), self.sets[item]
        total = lambda x: float(self.weigh(x).sum())
        return total(np.intersect1d(window, own, True)) / total(np.union1d(window, own))


def _spread(start: np.ndarray, n: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, ``n`` numbers each."""
    return np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())


def _windows(items: _Items, row: np.ndarray, h: np.ndarray, begin: np.ndarray, least: float) -> np.ndarray:
    """Item size, first shingle and text of all windows that hold the share ``least`` of an item's weight."""
    hit, k = items.find(h)
    order = np.argsort(k, kind="stable")
    before = np.full(len(hit), -1)  # the last place of the same shingle
    again = k[order][1:] == k[order][:-1]
    before[order[1:][again]] = hit[order[:-1][again]]
    n = items.bounds[k + 1] - items.bounds[k]
    item, place, text = items.item[_spread(items.bounds[k], n)], np.repeat(hit, n), np.repeat(row[hit], n)
    weight, before = np.repeat(items.weights[k], n), np.repeat(before, n)
    need = lambda i: np.maximum(least * items.total[i] - 1e-6, 1e-6)
    pair, number = np.unique(text * len(items.size) + item, return_inverse=True)
    some = (np.bincount(number, weight, len(pair)) >= need(pair % len(items.size)))[number]
    item, place, text, weight, before, number = (x[some] for x in (item, place, text, weight, before, number))
    # A shingle counts once in a window: for those that begin after its last place and reach this one.
    wide = items.size[item] - SHINGLE + 1
    enter = np.maximum(np.maximum(before + 1, place - wide + 1), begin[text])
    at, number, change = np.append(enter, place + 1), np.tile(number, 2), np.append(weight, -weight)
    order = np.lexsort((at, number))
    held, at, number = np.cumsum(change[order]), at[order], number[order]
    item, text = np.tile(item, 2)[order], np.tile(text, 2)[order]
    # A window may reach over the end of a text only if the text is shorter: then it is all of it.
    last = np.maximum(begin[text], begin[text + 1] - (items.size[item] - SHINGLE + 1))
    until = np.minimum(np.append(at[1:], 0), last + 1)
    good = np.flatnonzero((held >= need(item)) & (np.append(number[1:], -1) == number) & (until > at))
    n = until[good] - at[good]
    return np.unique(np.stack([np.repeat(items.size[item[good]], n), _spread(at[good], n), np.repeat(text[good], n)]), axis=1)


def _search(items: _Items, row: np.ndarray, at: np.ndarray, h: np.ndarray, begin: np.ndarray, least: float):
    """(text, item, first word, similarity) of windows that match items.

    ``row``, ``at`` and ``h``: text, word number and hash of each shingle;
    ``begin``: the first shingle of each text, and the end.
    """
    windows = _windows(items, row, h, begin, least)
    changes = np.flatnonzero(np.diff(windows[0])) + 1
    for some in (x[:, i:i + _AT_ONCE] for x in np.split(windows, changes, axis=1) for i in range(0, x.shape[1], _AT_ONCE)):
        length, (_, heads, texts) = some[0, 0], some
        tails = np.minimum(heads + length - SHINGLE + 1, begin[texts + 1])
        wide = tails - heads
        inner = _spread(heads, wide)
        prints = _fingerprints(h[inner], items.weigh(h[inner]), np.cumsum(wide) - wide)
        numbers, known = items.of_size[int(length)]
        for j, own_print in enumerate(prints):
            near = np.flatnonzero(_NEAR[own_print[None, :], known].any(axis=1))
            apart = np.unpackbits(known[near] ^ own_print, axis=1).sum(axis=1)
            for i in numbers[near[apart <= RADIUS]]:
                s = items.similarity(h[heads[j]:tails[j]], int(i))
                if s >= least:
                    yield int(texts[j]), int(i), int(at[heads[j]]), s


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text",
                       min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """(id, item, start, similarity) for each item that a document holds, at its best place.

    ``start`` is a word number.  Items and texts of fewer than five words,
    NULL ones included, have no shingles and match nothing.  Repeated rows
    are reported each.  The benchmark is read in blocks of at most ``BLOCK``
    items, so its size does not matter to the executors' memory.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).filter("text is not null")
    kinds = [texts.schema["id"].dataType.simpleString(), items.schema["item"].dataType.simpleString()]
    n_blocks = -(-items.count() // BLOCK) or 1
    block = F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks))

    def search(sent):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = _Items(*sent.value)
            for piece in pieces(batches):
                words = word_hashes(piece.column("text"), lower=True)
                at = words.windows(SHINGLE)
                row = words.rows()[at]
                begin = np.searchsorted(row, np.arange(len(piece) + 1))
                best = {}
                for text, item, start, s in _search(known, row, at - words.offsets[row], words.ngrams(at, SHINGLE),
                                                    begin, min_similarity):
                    best[text, item] = max(best.get((text, item), (0, 0)), (s, -start))
                yield pa.RecordBatch.from_arrays(
                    [piece.column("id").take(pa.array([t for t, _ in best], pa.int64())),
                     pa.array([known.ids[i] for _, i in best], to_arrow), pa.array([-x for _, x in best.values()], pa.int32()),
                     pa.array([s for s, _ in best.values()], pa.float64())], names=["id", "item", "start", "similarity"])
        return run

    to_arrow = items.select("item").limit(0).toArrow().schema.field("item").type
    found = None
    for b in range(n_blocks):
        rows = items.filter(block == b).orderBy("item", "text").collect()  # about BLOCK items
        sent = spark.sparkContext.broadcast(([r.item for r in rows], [r.text for r in rows]))
        part = texts.mapInArrow(search(sent), f"id {kinds[0]}, item {kinds[1]}, start int, similarity double")
        found = part if found is None else found.unionByName(part)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **settings) -> DataFrame:
    """The documents, same columns, without those whose own text holds a benchmark item; ids may be NULL or repeat."""
    texts = docs.select(text_digest(F.col(text_col)).alias("digest"), F.col(text_col).alias("text"))
    gone = find_contamination(texts, benchmark, "digest", "text", **settings).select(F.col("id").alias("digest")).distinct()
    rows = whole_row(docs).withColumn("digest", text_digest(F.col("doc")[text_col]))
    return rows.join(gone, "digest", "left_anti").select("doc.*")


def decontamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items: document, item, first word and similarity."""
    read = lambda name: spark.read.parquet(f"{tables_dir}/{name}.parquet")
    return find_contamination(read("documents"), read("benchmark")) \
        .withColumnsRenamed({"id": "doc_id", "item": "item_id", "start": "start_word"})
