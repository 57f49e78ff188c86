"""Writing results.

Tables are written as Parquet folders under a base folder that the caller
passes, by default the shared folder that the cluster names in
``spark.checkpoint.dir`` (see :func:`work_dir`).

Two write styles are offered:

* :func:`overwrite_table` / :func:`overwrite_partitions` -- plain Parquet
  overwrites, for tables rebuilt in full or per report date.
* :func:`write_version` -- numbered snapshots of a small table.  A merge
  reads one snapshot and writes the next, so the input is never overwritten
  while it is read.  Tables much larger than a batch are merged by
  :class:`freightline.sources.buckets.BucketedTable`.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from freightline.sources.tables import conform_to_schema

_SHARED_KEY = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Read from ``spark.checkpoint.dir``.  Only when the session has none and
    runs in local mode is a fresh local folder made and registered; a
    cluster session without the setting is an error, because a folder on
    the driver's disk is not visible to executors.
    """
    sc = spark.sparkContext
    base = spark.conf.get(_SHARED_KEY, None)
    if not base:
        current = sc.getCheckpointDir()
        if current:
            base = current.rsplit("/", 1)[0]
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {_SHARED_KEY} to a shared folder")
        base = tempfile.mkdtemp(prefix="freightline-")
        spark.conf.set(_SHARED_KEY, base)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder for one run of a job, unique to that run."""
    return f"{work_dir(spark)}/freightline/{label}/{uuid.uuid4().hex}"


def keep(df: DataFrame, label: str = "steps") -> DataFrame:
    """Write an intermediate result to the shared folder and read it back.

    This cuts the plan, so that later steps neither repeat the work before
    them nor plan it again, and a lost executor costs only the step at hand.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_dir(spark: SparkSession, name: str) -> str:
    """Default location of a named output table."""
    return f"{work_dir(spark)}/freightline/tables/{name}"


def overwrite_table(df: DataFrame, path: str, schema: T.StructType | None = None,
                    partition_by: list[str] | None = None) -> DataFrame:
    """Replace a table's rows (binding columns by name) and read it back."""
    if schema is not None:
        df = conform_to_schema(df, schema)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> DataFrame:
    """Replace only the partitions present in ``df``; others stay as they were.

    Uses Spark's dynamic partition overwrite, so running the same batch
    twice leaves the same table.  Rows are gathered by the partition value
    first, so a small value makes one file; Spark splits a large one over tasks.
    """
    spark = df.sparkSession
    (df.hint("rebalance", partition_col).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition_col)
       .parquet(path))
    return spark.read.parquet(path).select(*df.columns)


_VERSION = re.compile(r"^v=(\d+)$")


def complete_versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the complete ``v=N`` folders under ``root``, in order; none without a folder."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    found = []
    for status in fs.listStatus(jpath):
        m = _VERSION.match(status.getPath().getName())
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(m.group(1)))
    return sorted(found)


def write_version(df: DataFrame, root: str, version: int) -> DataFrame:
    """Write snapshot ``version`` (replacing a partial one) and read it back."""
    path = f"{root}/v={version}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def merge_by_key(current: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Upsert: rows of keys present in ``batch`` replace all current rows of those keys.

    Keys compare with NULL equal to NULL.  Written as an anti join plus a
    union, which Spark runs as one shuffle of each side on the keys.
    """
    touched = batch.select(*keys).distinct()
    cond = [current[k].eqNullSafe(touched[k]) for k in keys]
    kept = current.join(touched, cond, "left_anti")
    return kept.unionByName(batch.select(*current.columns))
