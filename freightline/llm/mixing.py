"""Mixing sources to target weights, measured in words.

Documents get hash-random keys.  Within a source, the words of all documents
with smaller keys add up to a position, and the mix takes documents up to the
position that meets the source's budget; a budget above the source's own size
repeats whole epochs first.  Positions come from a two-level prefix sum: the
range of keys is cut into fixed bins, bin totals are summed up per source,
and only the one bin in which the budget ends is sorted by key.  So no task
ever holds a source, however large it is.

Only Spark's own functions run here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightline.llm.text import text_digest, whole_row, words
from freightline.sources.sinks import keep

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (3, 1, 2)
#: Words of the mix as a share of all words.
SHARE = 1.5
#: No source gives more than this many times its size.
MAX_EPOCHS = 2
#: Leading bits of a key that number its bin: 4096 bins per source.
BIN_BITS = 12


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Words to take from each source, from its (source, source_size).

    Sources in code-point order, NULL last, take the weights in turn.  What a
    source can't give goes to the others by weight.  That has a closed form:
    with the sources ordered by what they can give per unit of weight, a
    prefix of them gives all it can, and the rest share what is left.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    # These windows span one row per source, never documents.
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    after = by_room.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]),
                   F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))))
    most = max_epochs * F.col("source_size")
    return (sizes.withColumn("weight", weight).withColumn("room", most / F.col("weight"))
            .withColumn("wanted", share * F.sum("source_size").over(everything))
            .withColumn("level", (F.col("wanted") - F.coalesce(F.sum(most).over(before), F.lit(0.0)))
                        / F.sum("weight").over(after))
            # the first source in this order that isn't used up sets the level of all after it
            .withColumn("level", F.min(F.when(F.col("room") >= F.col("level"), F.struct(
                F.row_number().over(by_room).alias("place"), "level"))).over(everything)["level"])
            .select("source", "source_size",
                    F.least(most.cast("double"), F.coalesce(F.col("level") * F.col("weight"), most))
                    .alias("target")))


def allocate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             source_col: str = "source", **settings) -> DataFrame:
    """How many words the mix takes from each document.

    Returns id, digest (of the text), size, source_size, target and taken.
    A NULL text has size 0; NULL is a source of its own.  The document at
    which a budget ends gives only the words still missing, so each source
    meets its target to the word.  Equal rows can't be told apart; which of
    them is cut does not change the result.
    """
    text = F.col(text_col)
    sized = keep(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.size(words(text)).cast("long").alias("size"),
        text_digest(text).alias("digest")) \
        .withColumn("key", F.xxhash64("id", "digest")) \
        .withColumn("bin", F.shiftrightunsigned(F.col("key"), 64 - BIN_BITS).cast("int")))
    bins = sized.groupBy("source", "bin").agg(F.sum("size").alias("bin_size"))
    sources = source_targets(bins.groupBy("source").agg(F.sum("bin_size").alias("source_size")), **settings)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.floor("target") / F.col("source_size"))).otherwise(0)
    placed = (bins.alias("b").join(sources.alias("s"), F.col("b.source").eqNullSafe(F.col("s.source")))
              .select("b.source", "bin", "bin_size", "source_size", "target", epochs.alias("epochs"))
              .withColumn("left", F.floor("target") - F.col("epochs") * F.col("source_size")
                          - F.sum("bin_size").over(Window.partitionBy("source").orderBy("bin"))
                          + F.col("bin_size")))
    d = sized.alias("d").join(placed.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source"))
                              & (F.col("d.bin") == F.col("p.bin"))) \
             .select("d.*", "bin_size", "source_size", "target", "epochs", "left")
    cut = (F.col("left") > 0) & (F.col("left") < F.col("bin_size"))
    whole = d.filter(~cut).withColumn("more", F.when(F.col("left") > 0, F.col("size")).otherwise(0))
    in_bin = Window.partitionBy("source", "bin").orderBy("key", "id", "digest") \
                   .rowsBetween(Window.unboundedPreceding, 0)
    part = d.filter(cut).withColumn("more", F.greatest(F.lit(0), F.least(
        F.col("size"), F.col("left") - F.sum("size").over(in_bin) + F.col("size"))))
    return whole.unionByName(part).select(
        "id", "digest", "size", "source_size", "target",
        (F.col("epochs") * F.col("size") + F.col("more")).cast("long").alias("taken"))


def _first_words(text: Column, n: Column, size: Column) -> Column:
    """The text itself, or its first ``n`` words joined by spaces if it has more."""
    return F.when(n >= size, text).otherwise(F.array_join(F.slice(words(text), F.lit(1), n.cast("int")), " "))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        source_col: str = "source", **settings) -> DataFrame:
    """The mixed corpus: the documents' columns and an epoch number, one row per copy taken.

    Documents that the mix leaves out are absent.  The one document per
    source at which the budget ends is shortened to the words still missing.
    A column ``epoch`` of the input is replaced.
    """
    taken = (allocate(docs, id_col, text_col, source_col, **settings).filter("taken > 0")
             .groupBy("id", "digest", "size").agg(F.collect_list("taken").alias("copies")))
    row = whole_row(docs)
    # Equal rows: the mix may take different amounts of them, so number them and pair them up.
    twin = Window.partitionBy("id", "digest").orderBy(F.col("doc")[source_col])
    numbered = (row.withColumn("id", F.col("doc")[id_col]).withColumn("digest", text_digest(F.col("doc")[text_col]))
                .withColumn("twin", F.row_number().over(twin) - 1))
    t = taken.alias("t")
    pairs = numbered.alias("d").join(t, F.col("d.id").eqNullSafe(F.col("t.id")) & (F.col("d.digest") == F.col("t.digest")))
    amount = F.get(F.sort_array("copies", asc=False), F.col("twin"))
    rows = (pairs.select("doc", "size", amount.alias("taken")).filter("taken > 0")
            .select("doc", "size", "taken", F.explode(F.sequence(
                F.lit(0), (F.ceil(F.col("taken") / F.col("size")) - 1).cast("int"))).alias("epoch"))
            .withColumn("n", F.least(F.col("size"), F.col("taken") - F.col("epoch") * F.col("size"))))
    columns = [(_first_words(F.col("doc")[c], F.col("n"), F.col("size")) if c == text_col else F.col("doc")[c]).alias(c)
               for c in docs.columns if c != "epoch"]
    return rows.select(*columns, "epoch")


def source_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the standard mix takes from each document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return allocate(docs).select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")
