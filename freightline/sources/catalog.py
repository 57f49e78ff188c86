"""Published tables: declared schema, comment and location in the Spark catalog.

Readers use a table's name and never see a half-written state.  New rows go to a
new folder, and the name points there only once all are written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from freightline.sources.tables import conform_to_schema


def _bare(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def publish_table(df: DataFrame, name: str, schema: T.StructType, comment: str, folder: str) -> DataFrame:
    """Write ``df`` under ``folder`` with the declared columns, and make it the catalog table ``name``.

    Columns bind by name; a missing one is an error.  If anything fails before
    all rows are written, the table keeps its earlier rows.  A changed schema
    replaces the table's entry, never its files: only tables that leave their
    files alone when dropped are accepted.  Earlier folders stay, for readers that
    are under way; the catalog tells which one is in use.
    """
    spark = df.sparkSession
    rows, path = conform_to_schema(df, schema), f"{folder}/{uuid.uuid4().hex}"
    exists = spark.catalog.tableExists(name)
    if exists and spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(f"{name} owns its files; publish under another name")
    rows.write.parquet(path)
    if exists and _bare(spark.table(name).schema) != _bare(schema):
        spark.sql(f"DROP TABLE {name}")
        exists = False
    if exists:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{_quoted(path)}'")
        spark.sql(f"COMMENT ON TABLE {name} IS '{_quoted(comment)}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path, "parquet", schema, comment)
    return spark.table(name)


def _quoted(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")
