"""Substring dedup by relative Lempel-Ziv parsing.

The reference is the corpus itself: every block of 20 words, wherever it
starts, is indexed under its first occurrence (smallest document, then
smallest place).  A document is parsed into factors, each the longest stretch
that goes on matching one place of the reference.  Blocks that reach over the
border between two factors are looked up on their own, so nothing that
repeats is missed there.  Words inside factors are duplicates and go.

How it spreads over a cluster: a block belongs to the smallest hash among its
8-word sequences.  Neighbouring blocks mostly share it, so they travel in one
row, and equal blocks always meet in one task.  Before that, each task finds
the repeats within its own texts and sends only first occurrences on, so a
passage that a third of all documents hold arrives once per piece of input, not
once per document.  Where a common sequence goes on differently each time, its
blocks would still meet in one task; a first pass finds such sequences, and
their blocks are dealt by the hash of the whole block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightline.llm.hashing import Words, all_word_hashes, pieces
from freightline.sources.sinks import keep

#: Words in a block: the shortest duplicate.
BLOCK = 20
_GRAM = 8
#: NULL ids become numbers from here on, one for each text, after all other ids.
_NO_ID = (1 << 63) - (1 << 40)
#: A sequence is common from so many rows on, or from this share of all rows.
_COMMON, _COMMON_SHARE = 5_000, 1e-5
#: Bytes of text in which a task looks for repeats before it sends the rest on.
_PIECE = 8 << 20
#: Rows of the index parsed at once.
_ROWS = 200_000

_FACTORS = "id long, start long, stop long, ref_id long, ref_start long"


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of values[i:i + width] for every i that has a full window."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - (width - reach)], values[width - reach:])


def _earliest(order: np.ndarray, same: np.ndarray) -> np.ndarray:
    """For each item the first of its run of equal ones; ``order`` sorts them, ``same`` compares neighbours."""
    head = np.maximum.accumulate(np.where(np.concatenate([[True], ~same]), np.arange(len(order)), 0))
    first = np.empty(len(order), np.int64)
    first[order] = order[head]
    return first


def _factors(doc: np.ndarray, start: np.ndarray, first: np.ndarray, block: int) -> list[np.ndarray]:
    """Columns of the factors: runs of repeated blocks whose first occurrences also follow each other."""
    again = np.flatnonzero((doc[first] != doc) | (start[first] != start))
    d, s, rd, rs = doc[again], start[again], doc[first[again]], start[first[again]]
    new = np.ones(len(again), bool)
    new[1:] = (d[1:] != d[:-1]) | (s[1:] != s[:-1] + 1) | (rd[1:] != rd[:-1]) | (rs[1:] != rs[:-1] + 1)
    head = np.flatnonzero(new)
    last = np.concatenate([head[1:], [len(again)]])[:len(head)] - 1
    return [d[head], s[head], s[last] + block, rd[head], rs[head]]


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """id, text, and own: a number that tells apart texts which share an id."""
    digest = F.xxhash64(F.col(text_col))
    return docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID) + F.shiftrightunsigned(digest, 24)).alias("id"),
                       F.col(text_col).alias("text"), digest.bitwiseAND(F.lit((1 << 31) - 1)).alias("own"))


def _keys(words: Words, at: np.ndarray, block: int) -> np.ndarray:
    return _sliding_min(words.ngrams(np.arange(len(words.hashes) - _GRAM + 1), _GRAM), block - _GRAM + 1)[at]


def _count_keys(block: int):
    """Tasks over texts: how many rows each frequent key will have in a piece, and a NULL key for all of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, size=_PIECE):
            words = all_word_hashes(piece)
            at = words.windows(block)
            if len(at):
                key = _keys(words, at, block)
                key, n = np.unique(key[np.append(True, (key[1:] != key[:-1]) | (at[1:] != at[:-1] + 1))], return_counts=True)
                often = n > max(2, _COMMON_SHARE * n.sum())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([None, *key[often].view(np.int64).tolist()], pa.int64()),
                     pa.array(np.append(n.sum(), n[often]))], names=["key", "n"])
    return run


def _common_keys(texts: DataFrame, block: int) -> np.ndarray:
    """Keys of sequences that a large share of all rows hold; at most 1 / _COMMON_SHARE of them."""
    counts = keep(texts.select("text").mapInArrow(_count_keys(block), "key long, n long").groupBy("key")
                  .agg(F.sum("n").alias("n")), "keys")
    total = counts.filter("key is null").agg(F.sum("n")).first()[0] or 0
    common = counts.filter(F.col("key").isNotNull() & (F.col("n") > max(_COMMON, _COMMON_SHARE * total)))
    return np.sort(np.array([r.key for r in common.collect()], np.int64).view(np.uint64))


def _index(block: int, common: np.ndarray):
    """Tasks over texts: factors found within a piece, and the first occurrences that it sends on."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, size=_PIECE):
            piece = piece.take(pc.sort_indices(piece, [("id", "ascending"), ("own", "ascending")]))
            words = all_word_hashes(piece)
            at = words.windows(block)
            if not len(at):
                continue
            rows = words.rows()[at]
            doc = piece.column("id").to_numpy()[rows]
            # Texts that share an id are places of one document, far apart.
            start = (at - words.offsets[rows]) + (piece.column("own").to_numpy()[rows] << 32)
            h = words.ngrams(at, block)
            key = _keys(words, at, block)
            key = np.where(np.isin(key, common), h, key)
            order = np.argsort(h, kind="stable")
            first = _earliest(order, h[order][1:] == h[order][:-1])
            found = _factors(doc, start, first, block)
            n = len(found[0])
            yield pa.RecordBatch.from_arrays(
                [pa.array(found[0]), *map(pa.array, found), pa.nulls(n, pa.binary())], names=_INDEX_NAMES)
            keep = np.flatnonzero(first == np.arange(len(first)))
            at, key, doc, start = at[keep], key[keep], doc[keep], start[keep]
            new = np.ones(len(at), bool)
            new[1:] = (at[1:] != at[:-1] + 1) | (key[1:] != key[:-1]) | (rows[keep][1:] != rows[keep][:-1])
            head = np.flatnonzero(new)
            # Six bytes of a block's hash, beside the eight of the key that equal blocks share.
            packed = np.ascontiguousarray(h[keep].view(np.uint8).reshape(-1, 8)[:, :6])
            bounds = np.append(head, len(at)).astype(np.int32) * 6
            blocks = pa.Array.from_buffers(pa.binary(), len(head), [None, pa.py_buffer(bounds), pa.py_buffer(packed)])
            none = pa.nulls(len(head), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(key[head].view(np.int64)), pa.array(doc[head]), pa.array(start[head]), none, none, none, blocks],
                names=_INDEX_NAMES)
    return run


_INDEX_NAMES = ["key", "id", "start", "stop", "ref_id", "ref_start", "blocks"]


def _parse(block: int):
    """Tasks over the index, sorted by key, document and place: factors across pieces."""
    def factors(table: pa.Table) -> list[np.ndarray]:
        key, doc, start = (table.column(c).to_numpy() for c in ("key", "id", "start"))
        column = table.column("blocks").combine_chunks()
        column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
        bounds = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
        n = np.diff(bounds) // 6
        h = np.zeros((int(n.sum()), 8), np.uint8)
        h[:, :6] = np.frombuffer(column.buffers()[2], np.uint8)[bounds[0]:bounds[-1]].reshape(-1, 6)
        h = h.view(np.uint64).ravel()
        key, doc = np.repeat(key, n), np.repeat(doc, n)
        start = np.repeat(start, n) + (np.arange(len(h)) - np.repeat(np.cumsum(n) - n, n))
        both = h * np.uint64(0x9E3779B97F4A7C15) + key.view(np.uint64)
        order = np.argsort(both, kind="stable")
        k, g = key[order], h[order]
        return _factors(doc, start, _earliest(order, (k[1:] == k[:-1]) & (g[1:] == g[:-1])), block)

    def out(columns: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=_INDEX_NAMES[1:6])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            own = batch.column("blocks").is_valid()
            yield batch.filter(pc.invert(own)).select(_INDEX_NAMES[1:6])
            held.append(batch.filter(own))
            if sum(map(len, held)) >= _ROWS:
                table = pa.Table.from_batches(held).combine_chunks()
                keys = table.column("key").to_numpy()
                cut = int(np.searchsorted(keys, keys[-1]))  # the last key may go on in the next batch
                if cut:
                    yield out(factors(table.slice(0, cut)))
                held = table.slice(cut).to_batches()
        if sum(map(len, held)):
            yield out(factors(pa.Table.from_batches(held).combine_chunks()))
    return run


def duplicate_factors(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      block: int = BLOCK) -> DataFrame:
    """Factors of at least ``block`` words that occur earlier in the corpus.

    Returns id, own, start and stop (word numbers, stop exclusive), ref_id, ref_own and
    ref_start: where an earlier occurrence begins.  ``own`` tells apart texts that share
    an id.  Long factors can come in several adjoining or overlapping rows.  NULL ids
    come after all others, each text as a document of its own; they are returned as
    numbers from 2**63 - 2**40 on.
    """
    texts = _texts(docs, id_col, text_col)
    index = texts.mapInArrow(_index(block, _common_keys(texts, block)), "key long, id long, start long, stop long, "
                                                                        "ref_id long, ref_start long, blocks binary")
    factors = (index.repartition("key").sortWithinPartitions("key", "id", "start")
               .mapInArrow(_parse(block), _FACTORS))
    place = lambda c: F.col(c).bitwiseAND(F.lit((1 << 32) - 1)).cast("int").alias(c)
    return factors.select("id", F.shiftright("start", 32).alias("own"), place("start"), place("stop"),
                          "ref_id", F.shiftright("ref_start", 32).alias("ref_own"), place("ref_start"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        total, gone, kept = [], [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            words = (text or "").encode().split()  # bytes split at exactly the six white-space characters
            total.append(len(words))
            left, at = [], 0
            for s in spans or ():
                left += words[at:s["start"]]
                at = max(at, s["stop"])
            left += words[at:]
            gone.append(len(words) - len(left))
            kept.append(b" ".join(left).decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(total, pa.int64()), pa.array(gone, pa.int64()),
             pa.array(kept, pa.large_string()).cast(pa.string())], names=["id", "n_words", "n_removed", "text"])


def remove_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      block: int = BLOCK) -> DataFrame:
    """Each document without the words of its duplicate factors.

    Returns id, n_words, n_removed and text (the words kept, joined by
    spaces).  NULL and empty texts have no words.  Equal rows are one place in
    the order, so they don't remove each other.  Different texts that share an
    id, or have none, are ordered by a digest, and each loses only its own duplicates.
    """
    spans = (duplicate_factors(docs, id_col, text_col, block).groupBy("id", "own")
             .agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans")))
    return (_texts(docs, id_col, text_col).join(spans, ["id", "own"], "left")
            .mapInArrow(_cut, "id long, n_words long, n_removed long, text string")
            .withColumn("id", F.when(F.col("id") < _NO_ID, F.col("id"))))


def substring_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, words removed as duplicates, and a digest of the rest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return remove_duplicates(docs).select(F.col("id").alias("doc_id"), "n_words", "n_removed",
                                          F.sha2("text", 256).alias("kept_sha256"))
