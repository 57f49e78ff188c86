"""Published catalog tables, and the release of rows with sound references."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightline.plans.releases import Reference, release_master_data
from freightline.plans.shipments import customer_groups
from freightline.sources.catalog import publish_table

SCHEMA = T.StructType([T.StructField("id", T.StringType(), metadata={"comment": "the key"}), T.StructField("n", T.IntegerType())])


def test_publish_switches_only_after_a_whole_write(spark, tmp_path):
    name, folder = f"published_{uuid.uuid4().hex}", str(tmp_path)
    frame = lambda n: spark.createDataFrame([(n, "a")], "n int, id string")
    publish_table(frame(1), name, SCHEMA, "it's a test", folder)
    assert spark.catalog.getTable(name).description == "it's a test"
    assert [(c.name, c.description) for c in spark.catalog.listColumns(name)] == [("id", "the key"), ("n", None)]
    broken = frame(2).withColumn("n", F.raise_error(F.lit("made up for the test")).cast("int"))
    with pytest.raises(Exception, match="made up for the test"):
        publish_table(broken, name, SCHEMA, "broken", folder)
    assert spark.table(name).collect() == [("a", 1)] and spark.catalog.getTable(name).description == "it's a test"
    assert publish_table(frame(3), name, SCHEMA, "third", folder).collect() == [("a", 3)]
    assert spark.catalog.getTable(name).description == "third"
    # A new schema replaces the table's entry and leaves its files.
    files = {f for _, _, names in os.walk(folder) for f in names}
    wider = T.StructType.fromDDL("id string, n long, note string")
    assert publish_table(frame(4).withColumn("note", F.lit("x")), name, wider, "wider", folder).collect() == [("a", 4, "x")]
    assert files < {f for _, _, names in os.walk(folder) for f in names}
    spark.sql(f"DROP TABLE {name}")


def test_tables_that_own_their_files_are_refused(spark, tmp_path):
    name = f"owner_{uuid.uuid4().hex}"
    spark.sql(f"CREATE TABLE {name} (id string, n int) USING parquet LOCATION '{tmp_path}/x'")
    assert spark.catalog.getTable(name).tableType == "EXTERNAL"
    spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}/db'")
    spark.sql(f"CREATE TABLE {name}.t (id string, n int) USING parquet")
    with pytest.raises(ValueError, match="owns its files"):
        publish_table(spark.createDataFrame([("a", 1)], SCHEMA), f"{name}.t", SCHEMA, "", str(tmp_path))
    spark.sql(f"DROP DATABASE {name} CASCADE")


def test_release_holds_back_rows_that_point_nowhere(spark, tmp_path):
    """Made-up tables with blank keys, repeated parents and one row that breaks two references."""
    tables = {"child": spark.createDataFrame([("p", "q", "a"), ("p", None, "zz"), ("p", "x", "zz"), ("", "q", "a"), ("p", "x", "a")],
                                             "k1 string, k2 string, other string"),
              "pairs": spark.createDataFrame([("p", "q"), ("p", "q"), (None, None)], "k1 string, k2 string"),
              "others": spark.createDataFrame([("a",)], "id string")}
    refs = [Reference("child", ("k1", "k2"), "pairs"), Reference("child", ("other",), "others", ("id",))]
    prefix = f"r{uuid.uuid4().hex}_"
    report = release_master_data(tables, str(tmp_path), refs, {"child": ("", "k1 string, k2 string, other string")}, prefix)
    assert {r[1]: tuple(r)[3:] for r in report.collect()} == {"k1,k2": (5, 2, 2, 1, 2), "other": (5, 0, 2, 1, 2)}
    assert sorted(spark.table(prefix + "child").collect()) == [("", "q", "a"), ("p", "q", "a")]
    held = spark.read.parquet(f"{tmp_path}/quarantine/child").collect()
    assert sorted(len(r.broken) for r in held) == [1, 1, 2]
    spark.sql(f"DROP TABLE {prefix}child")


def test_first_matching_prefix_names_the_group(spark):
    rules = spark.createDataFrame([(2, "Ab", "SECOND"), (1, "Abc", "FIRST"), (3, "X", None)],
                                  "priority int, prefix string, customer_group string")
    rows = [("Abcd", "acc", "FIRST"), ("Abx", None, "SECOND"), ("ab", "acc", "ab"), ("X1", "acc", "acc"),
            ("X2", None, None), (None, "acc", None), ("", "acc", "")]  # made-up names
    names = spark.createDataFrame(rows, "customer_name string, account string, want string")
    assert all(r.customer_group == r.want for r in customer_groups(names, rules).collect())
