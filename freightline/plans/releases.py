"""Release of master data: only rows whose references point somewhere are published.

Each reference is one join with the distinct keys of its parent.  A child table
with several references is read and written once, with the list of those that
each row breaks; the report, the quarantine and the release all read that.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightline.sources.catalog import publish_table
from freightline.sources.sinks import keep, overwrite_table, table_dir
from freightline.sources.tables import read_table


@dataclass(frozen=True)
class Reference:
    """Values of ``columns`` in ``child`` must stand together in a row of ``parent``."""

    child: str
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...] = ()  # the same names if empty

    @property
    def label(self) -> str:
        return f"{','.join(self.columns)} > {self.parent}"


REFERENCES = (
    Reference("attribute_values", ("attribute", "value_id"), "attribute_labels"),
    Reference("attribute_values", ("material_id",), "materials"),
    Reference("vendor_companies", ("vendor_id",), "vendor_master"),
    Reference("material_units", ("material_id",), "materials"),
    Reference("material_values", ("material_id",), "materials"),
    Reference("materials", ("copied_from",), "materials", ("material_id",)),
    Reference("hierarchy_paths", ("customer_id",), "customer_master"),
)

#: What is published: comment and columns of each table.
PUBLISHED = {
    "attribute_values": ("Attribute value ids of materials", "material_id string, attribute string, value_id string"),
    "vendor_companies": ("Companies that buy from a vendor", "vendor_id string, company_code string, minority_code string"),
    "material_units": ("Units of measure of materials, with their factors",
                       "material_id string, unit string, numerator decimal(5,0), denominator decimal(5,0), "
                       "barcode string, change_code string, modified_ts timestamp_ntz"),
    "material_values": ("Attribute texts of materials", "material_id string, attribute string, value_id string, "
                                                        "value string, language string, changed_ts timestamp_ntz"),
    "materials": ("Material change feed", "material_id string, material_type string, change_code string, "
                  "modified_ts timestamp_ntz, product_group string, purpose_code string, type_code string, "
                  "description_en string, description_fr string, copied_from string"),
    "hierarchy_paths": ("Places of customers in their hierarchies, from the top down",
                        "customer_id string, hierarchy_id string, is_current string, depth int, "
                        + ", ".join(f"id_{i} string, name_{i} string" for i in range(1, 13))),
}

REPORT_COLUMNS = ("child", "columns", "parent", "rows", "blank", "orphans", "missing_keys", "published")


def _blank(reference: Reference):
    return reduce(lambda a, b: a | b, [F.col(c).isNull() | (F.col(c).cast("string") == "") for c in reference.columns])


def mark_broken(child: DataFrame, references: Sequence[Reference], parents: Mapping[str, DataFrame]) -> DataFrame:
    """Adds ``broken``: labels of the references that a row breaks.  A blank key breaks none."""
    marks = []
    for i, ref in enumerate(references):
        names = [f"_parent{i}_{c}" for c in ref.columns]
        keys = parents[ref.parent].select(
            *[F.col(p).alias(n) for p, n in zip(ref.parent_columns or ref.columns, names)]).distinct()
        child = child.join(keys, [F.col(c) == F.col(n) for c, n in zip(ref.columns, names)], "left")
        marks.append(F.when(~_blank(ref) & F.col(names[0]).isNull(), F.lit(ref.label)))
    return child.withColumn("broken", F.array_compact(F.array(*marks))).drop(
        *[c for c in child.columns if c.startswith("_parent")])


def reference_report(marked: DataFrame, references: Sequence[Reference]) -> DataFrame:
    """Per reference of one child table: rows, blank keys, orphans, distinct missing keys, publishable rows."""
    orphan = [F.array_contains("broken", r.label) for r in references]
    stats = marked.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.size("broken") == 0).alias("published"),
        *[x for i, r in enumerate(references) for x in (
            F.count_if(_blank(r)).alias(f"blank{i}"), F.count_if(orphan[i]).alias(f"orphans{i}"),
            F.count_distinct(F.when(orphan[i], F.struct(*r.columns))).alias(f"missing{i}"))])
    return stats.select("rows", "published", F.inline(F.array(*[
        F.struct(F.lit(r.child).alias("child"), F.lit(",".join(r.columns)).alias("columns"), F.lit(r.parent).alias("parent"),
                 F.col(f"blank{i}").alias("blank"), F.col(f"orphans{i}").alias("orphans"),
                 F.col(f"missing{i}").alias("missing_keys")) for i, r in enumerate(references)]))).select(*REPORT_COLUMNS)


def release_master_data(tables: Mapping[str, DataFrame], folder: str, references: Sequence[Reference] = REFERENCES,
                        published: Mapping[str, tuple[str, str]] = PUBLISHED, prefix: str = "released_") -> DataFrame:
    """Publish each child table's sound rows as catalog table ``prefix`` + name, and report on all references.

    Rows that break a reference go to ``folder/quarantine/<table>`` with the
    references they break.  All tables are checked before the first is published.
    """
    children = list(dict.fromkeys(r.child for r in references))
    of = {c: [r for r in references if r.child == c] for c in children}
    marked = {c: keep(mark_broken(tables[c], of[c], tables), "references") for c in children}
    for c in children:
        overwrite_table(marked[c].filter(F.size("broken") > 0), f"{folder}/quarantine/{c}")
    for c in children:
        comment, columns = published[c]
        publish_table(marked[c].filter(F.size("broken") == 0), prefix + c, T.StructType.fromDDL(columns), comment,
                      f"{folder}/{c}")
    return reduce(DataFrame.unionByName, [reference_report(marked[c], of[c]) for c in children])


def master_data_release_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = {n for r in REFERENCES for n in (r.child, r.parent)}
    return release_master_data({n: read_table(spark, tables_dir, n) for n in sorted(names)},
                               table_dir(spark, "master_data"))
