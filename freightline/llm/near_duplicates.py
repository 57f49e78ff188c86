"""Near-duplicate documents by MinHash with tensored banding.

A document is the set of its distinct 5-word shingles.  Two small collections
of half-bands are computed, each half-band a few minhashes; the table keys are
all pairs of one half-band from either collection.  So 20 half-bands, 60
minhashes, serve 100 tables of 6 minhashes each, which would otherwise take 600.
There are as many half-bands as it takes for two documents that are just similar
enough to miss all tables with a chance of at most 1 in 6700: 20 for a
similarity of 0.85, 28 for 0.8.  The chance falls steeply above that.

Documents that meet in a table are candidates; their links are confirmed on
the full sets.  Not all pairs of a table are compared:

* Equal sets are first reduced to one representative.
* Then each table's hub, the member with the most company over all tables, is
  compared with every other member.  Copies of one text link to it or its like.
* Only between members that this leaves in different groups are the other
  pairs tried, and only those whose odd sketches allow a link.

The odd sketch of a set is a row of bits in which each element flips one.  Two
sketches differ in no more bits than their sets differ in elements, so the
test never loses a link, and it stops nearly all pairs that are only alike.

A link inside a group that is already connected would not change any result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightline.llm.hashing import mix, pieces, word_hashes
from freightline.llm.text import WORD, text_digest, whole_row
from freightline.operators.graph import connected_components
from freightline.sources.sinks import keep

SHINGLE = 5
#: Unless told otherwise, link documents that share at least this percentage of their joint shingles.
PERCENT = 85
#: Minhashes in a half-band, and the largest chance that documents that should link share none of a collection.
ROWS, MISS = 3, 7.4e-5
#: Bits of an odd sketch.
BITS = 1024
#: A NULL id sorts after all others.
_NO_ID = (1 << 63) - 1


def half_bands(percent: int) -> int:
    """Half-bands per collection that documents of this similarity need."""
    return max(1, math.ceil(math.log(MISS) / math.log(1 - (min(percent, 99) / 100) ** ROWS)))


def _signatures(n_halves: int):
    """Tasks over texts: size, digest, half-bands and odd sketch of every text's set; zeros for a text without words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            row, h = word_hashes(piece.column("text"), lower=True).shingles(SHINGLE)
            size = np.bincount(row, minlength=len(piece))
            full = np.flatnonzero(size)
            heads = np.searchsorted(row, full)
            digest = np.zeros((2, len(piece)), np.uint64)
            least = np.zeros((len(piece), 2 * n_halves * ROWS), np.uint64)
            if len(full):
                for k in (0, 1):
                    digest[k, full] = np.add.reduceat(mix(h, k + 1), heads)
                for k in range(least.shape[1]):
                    factor = mix(np.array([k], np.uint64), 3)[0] | np.uint64(1)
                    least[full, k] = np.minimum.reduceat((h ^ (h >> np.uint64(k % 31 + 1))) * factor, heads)
            halves = np.zeros((len(piece), 2 * n_halves), np.uint64)
            for k in range(ROWS):
                halves = mix(halves * np.uint64(31) + least[:, k::ROWS], 4)
            flips = np.bincount(row * BITS + (mix(h, 8) % np.uint64(BITS)).astype(np.int64), minlength=len(piece) * BITS)
            odd = np.packbits((flips & 1).astype(np.uint8).reshape(-1, BITS), axis=1).view(np.int64)
            lists = lambda a: pa.ListArray.from_arrays(
                pa.array(np.arange(0, a.size + 1, a.shape[1], np.int32)), pa.array(a.ravel()))
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), pa.array(size), *map(pa.array, digest.view(np.int64)),
                 lists(halves.view(np.int64)), lists(odd)], names=["id", "n", "set1", "set2", "halves", "odd"])
    return run


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        row, h = word_hashes(piece.column("text"), lower=True).shingles(SHINGLE)
        bounds = np.searchsorted(row, np.arange(len(piece) + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [piece.column("id"), pa.ListArray.from_arrays(bounds, pa.array(h.view(np.int64)))], names=["id", "shingles"])


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether the sketches of ``a`` and ``b`` allow the similarity that a link takes."""
    flipped = F.aggregate(F.zip_with(f"{a}.odd", f"{b}.odd", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                          F.lit(0), lambda total, x: total + x)
    return flipped * (100 + percent) <= (F.col(f"{a}.n") + F.col(f"{b}.n")) * (100 - percent)


def _tables(reps: DataFrame, n_halves: int) -> DataFrame:
    """(key, id): the tables in which a document has company, one row each.

    Half-bands that nobody shares can't lead to a shared table, so only the
    others are combined.  Most documents end here.
    """
    halves = reps.select("id", F.posexplode("halves").alias("slot", "value"))
    shared = halves.groupBy("slot", "value").agg(F.count("*").alias("n")).filter("n > 1")
    own = (halves.join(shared, ["slot", "value"], "left_semi").groupBy("id")
           .agg(F.collect_list(F.struct("slot", "value")).alias("s")))  # at most 2 * n_halves each
    side = lambda first: F.filter("s", lambda x: (x["slot"] < n_halves) == F.lit(first))
    keys = keep(own.select("id", F.explode(side(True)).alias("a"), side(False).alias("bs"))
            .select("id", "a", F.explode("bs").alias("b"))
            .select(F.xxhash64("a.slot", "a.value", "b.slot", "b.value").alias("key"), "id",
                    F.col("a.slot").alias("a"), (F.col("b.slot") - n_halves).alias("b")))
    company = keys.groupBy("key").agg(F.count("*").alias("members")).filter("members > 1")
    return keep(keys.join(company, "key"))


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those (a, b) whose full shingle sets are similar enough."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = keep(texts.join(ids, "id", "left_semi").mapInArrow(_sets, "id long, shingles array<long>")
            .groupBy("id").agg(F.min("shingles").alias("shingles")))
    side = lambda x: sets.select(F.col("id").alias(x), F.col("shingles").alias(f"{x}_set"))
    both = F.size(F.array_intersect("a_set", "b_set"))
    return (keep(pairs.join(side("b"), "b").join(side("a"), "a")
            .filter(100 * both >= percent * (F.size("a_set") + F.size("b_set") - both)).select("a", "b")))


def _grouped(ids: DataFrame, links: DataFrame) -> DataFrame:
    """(id, component) for all ids; without a link an id is its own component."""
    linked = connected_components(links, "a", "b").withColumnRenamed("vertex", "id")
    return keep(ids.join(linked, "id", "left").select("id", F.coalesce("component", "id").alias("component")))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          percent: int = PERCENT) -> DataFrame:
    """(id, n_shingles, component), one row per document.

    Documents link that share at least ``percent`` of their joint shingles.
    The component is the smallest id that links lead to, the document's own
    included.  NULL texts and texts without words have no shingles and link
    with nothing.  Rows that share an id are one document and share a
    component.  NULL ids count as one document, the largest.
    """
    n_halves = half_bands(percent)
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("id"), F.col(text_col).alias("text"))
    signed = keep(texts.mapInArrow(_signatures(n_halves), "id long, n long, set1 long, set2 long, halves array<long>, "
                                                     "odd array<long>"))
    same = ["n", "set1", "set2"]
    reps = keep(signed.filter("n > 0").groupBy(*same)
            .agg(F.min(F.struct("id", "halves", "odd")).alias("r")).select(*same, "r.*"))
    members = _tables(reps, n_halves)
    company = members.groupBy("id").agg(F.sum("members").alias("company"))
    hubs = (members.join(company, "id").groupBy("key")
            .agg(F.min(F.struct(-F.col("company"), "id")).alias("first")).select("key", F.col("first.id").alias("hub")))
    signs = reps.groupBy("id").agg(F.min(F.struct("n", "odd", "halves")).alias("sign"))
    side = lambda x: signs.select(F.col("id").alias(x), F.col("sign").alias(f"{x}_sign"))
    spokes = keep(members.join(hubs, "key").filter("id != hub")
              .select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()
              .join(side("b"), "b").join(side("a"), "a").filter(_may_link("a_sign", "b_sign", percent))
              .select("a", "b"))
    links = _confirmed(spokes, texts, percent)
    groups = _grouped(signs.select("id"), links)

    placed = keep(members.join(groups, "id"))
    split = (placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .filter("low < high").select("key"))
    open_tables = placed.join(split, "key", "left_semi").join(signs, "id") \
                        .select("key", "a", "b", "id", "component", "sign")
    x, y = open_tables.alias("x"), open_tables.alias("y")
    # Of the tables that two documents share, the one of the first equal half-bands compares them.
    first = lambda start: F.array_position(F.zip_with(F.slice("x.sign.halves", start, n_halves), F.slice("y.sign.halves", start, n_halves),
                                                      lambda p, q: p == q), F.lit(True)) - 1
    across = keep(x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.component") != F.col("y.component"))
                     & (F.col("x.id") < F.col("y.id")) & (first(1) == F.col("x.a"))
                     & (first(n_halves + 1) == F.col("x.b")) & _may_link("x.sign", "y.sign", percent))
              .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()
              .join(spokes, ["a", "b"], "left_anti"))
    if across.limit(1).count():
        groups = _grouped(groups.select("id"), links.unionByName(_confirmed(across, texts, percent)))

    known = reps.select(*same, "id").join(groups, "id").select(*same, "component")
    own = lambda c: F.nullif(c, F.lit(_NO_ID))
    return signed.select("id", *same).join(known, same, "left").select(
        own(F.col("id")).alias("id"), F.col("n").alias("n_shingles"),
        own(F.coalesce("component", "id")).alias("component"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         percent: int = PERCENT) -> DataFrame:
    """The documents, same columns, with one of each group: the one with the smallest id.

    Only the texts decide what is a near copy, so ids may be NULL or repeat.
    A NULL id sorts last.  Texts without words, NULL ones included, all stay.
    """
    order = lambda c: F.coalesce(c.cast("long"), F.lit(_NO_ID))
    texts = docs.select(order(F.col(id_col)).alias("first"), text_digest(F.col(text_col)).alias("digest"),
                        F.col(text_col).alias("text"))
    groups = (near_duplicate_groups(texts, "digest", "text", percent).filter("n_shingles > 0")
              .select(F.col("id").alias("digest"), "component").distinct())
    least = texts.groupBy("digest").agg(F.min("first").alias("first"))
    placed = keep(groups.join(least, "digest"))
    stays = (placed.groupBy("component").agg(F.min(F.struct("first", "digest")).alias("s"), F.count("*").alias("n"))
             .filter("n > 1").select("component", F.col("s.digest").alias("stays")))
    gone = placed.join(stays, "component").filter("digest != stays").select("digest")
    text = F.col("doc")[text_col]
    rows, worded = whole_row(docs), F.coalesce(text.rlike(WORD), F.lit(False))
    one_each = (rows.filter(worded).withColumn("digest", text_digest(text)).join(gone, "digest", "left_anti")
                .groupBy("digest").agg(F.min_by("doc", F.struct(order(F.col("doc")[id_col]), F.xxhash64("doc"))).alias("doc")))
    return one_each.select("doc").unionByName(rows.filter(~worded)).select("doc.*")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and whether the document is the one to keep."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return near_duplicate_groups(docs, percent=85).select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
        F.col("id").eqNullSafe(F.col("component")).alias("kept"))
