"""Customer hierarchy: flattened paths, size-limited buckets and ancestry.

The hierarchy arrives flattened: one row per customer and version with
twelve id/name levels, levels below the depth repeating the leaf.  Two
level-2 parents are so wide that reporting tools cannot list their
children, so their level-3 children are grouped into numbered buckets of
5,000 that become a new level 3.

Scale notes.  The wide parents hold most customers: numbering their
children with a window partitioned by parent would put each parent in one
task.  :func:`hierarchy_buckets` uses a range-partitioned numbering
instead (:func:`freightline.operators.relational.row_number_in_groups`),
so a parent's children spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightline.functions import codes
from freightline.operators.graph import ancestor_closure
from freightline.operators.relational import row_number_in_groups
from freightline.sources.sinks import overwrite_table, table_dir
from freightline.sources.tables import read_table

LEVELS = range(1, 13)
HIERARCHY_SCHEMA = T.StructType(
    [T.StructField("customer_id", T.StringType())]
    + [T.StructField(f"l{k}_{part}", T.StringType()) for k in LEVELS for part in ("id", "name")])


def current_paths(paths: DataFrame, hierarchy: str = codes.MAIN_HIERARCHY,
                  root: str | None = codes.HIERARCHY_ROOT) -> DataFrame:
    """Current rows (is_current exactly 'Y') of one hierarchy, optionally under one root."""
    cond = (F.col("hierarchy_id") == hierarchy) & (F.col("is_current") == "Y")
    if root is not None:
        cond = cond & (F.col("id_1") == root)
    return paths.filter(cond)


def required_fields(paths: DataFrame, required: Sequence[str] = ("id_1", "id_2", "id_3")) -> DataFrame:
    """Rows, rows missing a required level id (NULL; '' is present), and whether none do."""
    missing = F.lit(False)
    for c in required:
        missing = missing | F.col(c).isNull()
    return paths.agg(F.count(F.lit(1)).alias("rows"), F.count_if(missing).alias("missing")) \
                .withColumn("passed", F.col("missing") == 0)


def bucket_label(parent: Column, rn: Column, size: int, max_buckets: int) -> Column:
    """'<parent>-LIST-NN' for the first ``size * max_buckets`` children, then 'LIST-NEW'."""
    n = F.ceil(rn / F.lit(size)).cast("int")
    return F.when(rn <= size * max_buckets,
                  F.concat(parent, F.lit("-LIST-"), F.lpad(n.cast("string"), 2, "0"))) \
            .otherwise(F.lit("LIST-NEW"))


def hierarchy_buckets(used: DataFrame, wide_parents: Sequence[str] = codes.WIDE_PARENTS,
                      size: int = codes.BUCKET_SIZE,
                      max_buckets: int = codes.MAX_BUCKETS) -> DataFrame:
    """Number each wide parent's distinct level-3 (id, name) pairs by name then id.

    NULL names sort first.  Rank n goes to bucket ceil(n / size).
    """
    children = (used.filter(F.col("id_2").isin(*wide_parents))
                    .select(F.col("id_2").alias("parent_id"), F.col("id_3").alias("child_id"),
                            F.col("name_3").alias("child_name"))
                    .distinct())
    numbered = row_number_in_groups(
        children, ["parent_id"],
        [F.col("child_name").asc_nulls_first(), F.col("child_id").asc_nulls_first()])
    return numbered.withColumn("bucket", bucket_label(F.col("parent_id"), F.col("rn"),
                                                      size, max_buckets))


def insert_bucket_level(used: DataFrame, buckets: DataFrame,
                        wide_parents: Sequence[str] = codes.WIDE_PARENTS) -> DataFrame:
    """Insert the bucket as level 3 under wide parents and blank levels below the depth.

    Rows under a wide parent gain one level of depth; their old levels 3-11
    move to 4-12 and the old level 12 is dropped.  Then every level 3-12
    deeper than the row's depth becomes ''.  Rows of other parents skip the
    join altogether.
    """
    wide = F.col("id_2").isin(*wide_parents)
    b = buckets.select(F.col("parent_id").alias("_p"), F.col("child_id").alias("_c"),
                       F.col("child_name").alias("_n"), F.col("bucket").alias("_bucket"))
    under = used.filter(flag_col(wide))
    under = under.join(b, (under["id_2"] == b["_p"]) & under["id_3"].eqNullSafe(b["_c"])
                       & under["name_3"].eqNullSafe(b["_n"]), "left")
    shifted = under.select(
        (F.col("depth") + 1).alias("depth"),
        *[_shift(k, part) for k in LEVELS for part in ("id", "name")])
    others = used.filter(~flag_col(wide)).select(
        "depth", *[F.col(f"{part}_{k}").alias(f"l{k}_{part}") for k in LEVELS
                   for part in ("id", "name")])
    rows = shifted.unionByName(others)
    blanked = rows.select("depth", *[
        (F.when(flag_col(F.lit(k) > F.col("depth")), F.lit("")).otherwise(F.col(f"l{k}_{part}"))
         if k >= 3 else F.col(f"l{k}_{part}")).alias(f"l{k}_{part}")
        for k in LEVELS for part in ("id", "name")])
    leaf = F.lit("")
    for k in reversed(LEVELS):
        leaf = F.when(F.col("depth") == k, F.col(f"l{k}_id")).otherwise(leaf)
    return blanked.select(leaf.alias("customer_id"),
                          *[f"l{k}_{part}" for k in LEVELS for part in ("id", "name")])


def _shift(k: int, part: str) -> Column:
    if k <= 2:
        src = F.col(f"{part}_{k}")
    elif k == 3:
        src = F.col("_bucket")
    else:
        src = F.col(f"{part}_{k - 1}")
    return src.alias(f"l{k}_{part}")


def flag_col(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def customer_hierarchy(paths: DataFrame) -> DataFrame:
    used = current_paths(paths)
    return insert_bucket_level(used, hierarchy_buckets(used))


def hierarchy_links(paths: DataFrame) -> DataFrame:
    """(child, parent) links between consecutive non-blank, different levels."""
    steps = F.array(*[F.struct(F.col(f"id_{k + 1}").alias("child"), F.col(f"id_{k}").alias("parent"))
                      for k in range(1, 12)])
    links = paths.select(F.inline(steps)) \
                 .filter((F.col("parent") != "") & (F.col("child") != "") & (F.col("parent") != F.col("child")))
    return links.distinct()


def hierarchy_ancestor_closure(paths: DataFrame) -> DataFrame:
    used = current_paths(paths, root=None)
    closure = ancestor_closure(hierarchy_links(used))
    return closure.select(F.col("node").alias("node_id"), F.col("ancestor").alias("ancestor_id"),
                          F.col("distance").cast("int"))


class RequiredFieldsError(ValueError):
    """Raised when hierarchy rows lack a required level id."""


# --------------------------------------------------------------------------
# Jobs


def _paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "hierarchy_paths")


def hierarchy_required_fields_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return required_fields(_paths(spark, tables_dir))


def hierarchy_buckets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hierarchy_buckets(current_paths(_paths(spark, tables_dir))).select(
        "parent_id", "child_id", "child_name", "rn", "bucket")


def customer_hierarchy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate, then write the hierarchy lookup with its declared schema.

    Nothing is written when any row lacks a required level id.
    """
    paths = _paths(spark, tables_dir)
    check = required_fields(paths).collect()[0]
    if not check["passed"]:
        raise RequiredFieldsError(f"{check['missing']} hierarchy rows lack a required level id")
    return overwrite_table(customer_hierarchy(paths), table_dir(spark, "customer_hierarchy"),
                           schema=HIERARCHY_SCHEMA)


def hierarchy_ancestor_closure_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hierarchy_ancestor_closure(_paths(spark, tables_dir))
