"""Relational building blocks expressed with Spark's own operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightline.sources.sinks import work_dir


def rows_at_extremes(df: DataFrame, keys: Sequence[str], ts: str, side: Column,
                     side_first_is_min: Column) -> DataFrame:
    """Keep every row tied at its group's extreme time for its side.

    ``side`` is a boolean column splitting the group in two; rows where it
    is true keep the group's minimum ``ts`` among those rows, the others the
    maximum among theirs.  One unordered window per group computes both
    extremes in a single pass, so all tied rows survive.  Rows with a NULL
    key part or time are dropped first.
    """
    keep = F.col(ts).isNotNull()
    for k in keys:
        keep = keep & F.col(k).isNotNull()
    w = Window.partitionBy(*keys)
    lo = F.min(F.when(side, F.col(ts))).over(w)
    hi = F.max(F.when(~side, F.col(ts))).over(w)
    return (df.filter(keep)
              .withColumn("_side", side)
              .withColumn("_lo", lo)
              .withColumn("_hi", hi)
              .filter(F.when(F.col("_side"), F.col(ts) == F.col("_lo"))
                       .otherwise(F.col(ts) == F.col("_hi")))
              .drop("_side", "_lo", "_hi"))


def sum_of_max(df: DataFrame, fine: Sequence[str], coarse: Sequence[str], value: str,
               alias: str | None = None) -> DataFrame:
    """MAX at a fine grain removes repeats, then SUM rolls up to a coarser one.

    ``coarse`` must be a function of ``fine`` (every coarse key column is a
    fine key column or derived from them).
    """
    alias = alias or value
    fine_cols = list(dict.fromkeys(list(coarse) + list(fine)))
    per_fine = df.groupBy(*fine_cols).agg(F.max(value).alias("_m"))
    return per_fine.groupBy(*coarse).agg(F.sum("_m").alias(alias))


def concat_pivot(df: DataFrame, key: str | Sequence[str], attribute: str, value: str,
                 wanted: Iterable[tuple[str, str]], sep: str = "") -> DataFrame:
    """Long to wide: one column per wanted attribute of its values.

    ``wanted`` pairs an attribute code with its output column.  Each column
    holds the attribute's non-NULL values sorted and joined by ``sep``
    (repeats kept); an attribute with no value gives ''.  Only keys with at
    least one wanted attribute get a row.  One aggregation and one sorted
    list per key, whatever the number of columns.
    """
    keys = [key] if isinstance(key, str) else list(key)
    wanted = list(wanted)
    codes = [code for code, _ in wanted]
    pair = F.struct(F.col(attribute).alias("code"), F.col(value).alias("text"))
    per_key = (df.filter(F.col(attribute).isin(*codes)).groupBy(*keys)
               .agg(F.array_sort(F.collect_list(F.when(F.col(value).isNotNull(), pair))).alias("_pairs")))
    texts = lambda code: F.transform(F.filter("_pairs", lambda p: p["code"] == code), lambda p: p["text"])
    return per_key.select(*keys, *[F.array_join(texts(code), sep).alias(name) for code, name in wanted])


def top_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                  rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (row numbers, no ties).

    Spark plans a filter on ``row_number() <= k`` as a window group limit,
    which trims each group before the final sort.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .filter(F.col(rank_col) <= k))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the first by ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def row_number_in_groups(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                         out: str = "rn") -> DataFrame:
    """Number rows 1, 2, ... within each group by ``order``, for very large groups.

    A window partitioned by the group would send a whole group to one task.
    Instead the rows are range-partitioned on (group, order), so one group
    may span many tasks; each task numbers its rows in sorted order, and a
    table of per-task counts gives each task its starting offset.  That
    table has one row per task and group it holds -- at most the task count
    plus the group count -- and is broadcast, so use this operator for a
    bounded number of groups (such as the few very wide parents of a
    hierarchy).  ``order`` must make rows unique within a group.
    """
    sort_cols = [F.col(g).asc_nulls_first() for g in group] + list(order)
    ranged = (df.repartitionByRange(*sort_cols)
                .sortWithinPartitions(*sort_cols)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_mid", F.monotonically_increasing_id()))
    # monotonically_increasing_id is (partition << 33) + position in partition.
    # The numbered rows feed both the per-task counts and the final join, so
    # they are checkpointed once: both branches then see the same task ids,
    # however adaptive execution coalesces partitions or a lost task reruns.
    work_dir(df.sparkSession)
    ranged = ranged.withColumn(
        "_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33) + 1).checkpoint()
    counts = ranged.groupBy(*group, "_pid").agg(F.count(F.lit(1)).alias("_n"),
                                                F.min("_local").alias("_start"))
    w = (Window.partitionBy(*group).orderBy("_pid")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(
        *[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)],
        F.col("_pid").alias("_opid"), "_start",
        F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    cond = [F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(group)]
    cond.append(F.col("_pid") == F.col("_opid"))
    joined = ranged.join(F.broadcast(offsets), cond, "inner")
    return joined.select(
        *df.columns,
        (F.col("_off") + F.col("_local") - F.col("_start") + 1).cast("int").alias(out))
