"""Reading the raw extracts.

Every job receives a folder of Parquet tables (``<folder>/<name>.parquet``)
and reads only the columns it uses, so Spark prunes the scan and pushes
filters into the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               columns: Iterable[str] | None = None) -> DataFrame:
    """Read one extract, optionally projecting to ``columns`` right away."""
    df = spark.read.parquet(table_path(tables_dir, name))
    if columns is not None:
        df = df.select(*columns)
    return df


class MissingColumnsError(ValueError):
    """Raised when an input lacks columns that its declared schema requires."""


def conform_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, in order, cast to their types.

    Unlike ``DataFrame.to``, a missing column is an error rather than a
    silent NULL column, and casts are lenient (bad text becomes NULL).
    """
    have = {c.lower() for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in have]
    if missing:
        raise MissingColumnsError(f"missing columns: {', '.join(missing)}")
    out = []
    for f in schema.fields:
        col = F.col(f.name)
        if df.schema[f.name].dataType != f.dataType:
            col = col.try_cast(f.dataType)
        out.append(col.alias(f.name))
    return df.select(*out)


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet with a declared schema, failing when a column is absent."""
    raw = spark.read.parquet(path)
    return conform_to_schema(raw, schema)


_D182 = T.DecimalType(18, 2)

# Declared layout of the raw tender event extract.
TENDER_EVENTS_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in (
        "load_id", "carrier_id", "carrier_name", "service", "freight_type",
        "event_type", "reason_code")]
    + [T.StructField("event_ts", T.TimestampNTZType()),
       T.StructField("ship_date", T.DateType())]
    + [T.StructField(n, T.StringType()) for n in (
        "weekday_name", "origin_site", "origin_location", "origin_zone",
        "dest_site", "dest_location", "dest_zone", "postal_raw", "postal_final",
        "country_from", "country_to", "customer_id", "customer_name",
        "customer_l4_id", "customer_l4_name", "allocation_type")]
    + [T.StructField("weekly_award", T.DecimalType(18, 4))]
    + [T.StructField(f"cap_{d}", T.IntegerType())
       for d in ("sun", "mon", "tue", "wed", "thu", "fri", "sat")]
    + [T.StructField("distance", T.IntegerType())]
    + [T.StructField(n, _D182) for n in (
        "line_haul", "fuel", "accessorial", "auction", "carrier_mix",
        "unsourced", "total_cost")]
)
