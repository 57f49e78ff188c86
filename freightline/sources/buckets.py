"""Keyed tables for merges: Parquet folders per hash bucket of the key.

A batch reads and rewrites only the buckets that its keys fall into, so a
merge costs what the batch touches and not what the table holds.  Every
batch has a version number.  Its rows go to a new folder; then a small list
of each bucket's folders is written as ``versions/v=N``, and only this makes
them the table's rows.  A write that fails leaves the table as it was, and a
batch whose version is complete is not applied again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightline.sources.sinks import complete_versions, merge_by_key

_BUCKET = "key_bucket"
#: A bucket to which so many batches were added is rewritten in one piece.
MAX_FOLDERS = 32


class BucketedTable:
    """A table under ``root`` whose rows lie in ``buckets`` folders by the hash of ``keys``.

    Choose ``buckets`` for the size that the table will reach, about a
    gigabyte each; it can't change later.  NULL keys have a bucket like
    all others.  An object that writes many versions, as a stream does,
    deletes the folders it wrote itself once two newer versions do without them.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str], buckets: int = 64):
        self.spark, self.root, self.schema, self.keys, self.buckets = spark, root, schema, list(keys), buckets
        self._own: set[tuple[int, str]] = set()
        self._known: dict[int, set[tuple[int, str]]] = {}  # a complete version never changes

    def _bucket(self):
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int").alias(_BUCKET)

    def _folders(self, before: int | None = None) -> set[tuple[int, str]]:
        """(bucket, folder) of the newest complete version, or of the newest one older than ``before``."""
        versions = [v for v in complete_versions(self.spark, f"{self.root}/versions") if before is None or v < before]
        if not versions:
            return set()
        if versions[-1] not in self._known:
            listed = self.spark.read.parquet(f"{self.root}/versions/v={versions[-1]}").collect()
            if any(r.buckets != self.buckets for r in listed):
                raise ValueError(f"{self.root} has {listed[0].buckets} buckets, not {self.buckets}")
            self._known = {versions[-1]: {(r.bucket, r.folder) for r in listed}}
        return self._known[versions[-1]]

    def _path(self, bucket: int, folder: str) -> str:
        return f"{self.root}/rows/{folder}/{_BUCKET}={bucket}"

    def is_complete(self, version: int) -> bool:
        return version in complete_versions(self.spark, f"{self.root}/versions")

    def touched(self, rows: DataFrame) -> set[int]:
        """The buckets that the keys of ``rows`` fall into."""
        return {r[0] for r in rows.select(self._bucket()).distinct().collect()}

    def rows(self, buckets: Iterable[int] | None = None, before: int | None = None) -> DataFrame:
        """The table's rows, on request only those of some buckets, or as they were before a version."""
        wanted = None if buckets is None else set(buckets)
        paths = [self._path(b, f) for b, f in sorted(self._folders(before)) if wanted is None or b in wanted]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def merge(self, batch: DataFrame, version: int) -> DataFrame:
        """Rows of the keys in ``batch`` replace all earlier rows of these keys."""
        if not self.is_complete(version):
            touched = self.touched(batch)
            self.replace(merge_by_key(self.rows(touched, version), batch, self.keys), touched, version)
        return self.rows()

    def append(self, batch: DataFrame, version: int) -> DataFrame:
        """Adds the rows of ``batch`` without reading the rows that are there."""
        if not self.is_complete(version):
            counts: dict[int, int] = {}
            for b, _ in self._folders(version):
                counts[b] = counts.get(b, 0) + 1
            full = {b for b in self.touched(batch) if counts.get(b, 0) >= MAX_FOLDERS}
            rows = batch.select(*self.schema.names)
            self._write(rows.unionByName(self.rows(full, version)) if full else rows, full, version)
        return self.rows()

    def replace(self, rows: DataFrame, buckets: Iterable[int], version: int) -> DataFrame:
        """Makes ``rows`` all there is in ``buckets``; they must lie in these."""
        if not self.is_complete(version):
            self._write(rows, set(buckets), version, only=True)
        return self.rows()

    def _write(self, rows: DataFrame, replaced: set[int], version: int, only: bool = False) -> None:
        folder = f"{version}-{uuid.uuid4().hex}"
        path = f"{self.root}/rows/{folder}"
        # Gathers each bucket into few files; Spark splits a bucket that is too large for one task.
        (rows.select(*self.schema.names, self._bucket()).hint("rebalance", _BUCKET)
         .write.partitionBy(_BUCKET).parquet(path))
        written = {(int(name.split("=")[1]), folder) for name in self._names(path) if name.startswith(f"{_BUCKET}=")}
        if only and {b for b, _ in written} - replaced:
            raise ValueError("rows outside the buckets to replace")
        before = self._folders(version)
        now = {(b, f) for b, f in before if b not in replaced} | written
        (self.spark.createDataFrame([(b, f, self.buckets) for b, f in sorted(now)], "bucket int, folder string, buckets int")
         .coalesce(1).write.mode("overwrite").parquet(f"{self.root}/versions/v={version}"))
        self._known = {version: now}
        self._own |= written
        for unused in self._own - now - before:
            self._fs(self.root).delete(self._hadoop_path(self._path(*unused)), True)
            self._own.discard(unused)

    def _hadoop_path(self, path: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._hadoop_path(path).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _names(self, path: str) -> list[str]:
        return [s.getPath().getName() for s in self._fs(path).listStatus(self._hadoop_path(path))]
