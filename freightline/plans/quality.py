"""Data quality and run gating: freshness, load completion, duplicates, business days.

These replace sleep-and-retry sensors with queries: each returns a small
table that a scheduler can read to decide whether a downstream job runs.
All are aggregates whose map side reduces each task to a few rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightline.functions.columns import flag
from freightline.sources.tables import read_table

# (source table, date expression, allowed age in days) checked before the daily jobs.
FRESHNESS_CHECKS = (
    ("tariff_lines", "report_date", 10),
    ("tender_events", "to_date(event_ts)", 7),
    ("freight_charges", "created_date", 7),
    ("shipment_events", "to_date(event_time)", 7),
)


def data_freshness(df: DataFrame, source: str, date_expr: str, as_of: str,
                   max_age_days: int) -> DataFrame:
    """One row: the newest non-NULL date and whether it is within ``max_age_days`` of ``as_of``."""
    latest = df.agg(F.max(F.expr(date_expr)).cast("date").alias("latest"))
    return latest.select(
        F.lit(source).alias("source"), "latest", F.lit(max_age_days).alias("max_age_days"),
        flag(F.col("latest") >= F.date_sub(F.lit(as_of).cast("date"), max_age_days))
        .alias("fresh"))


def input_freshness(tables: dict[str, DataFrame], as_of: str = "2020-01-06",
                    checks=FRESHNESS_CHECKS) -> DataFrame:
    out = None
    for name, expr, days in checks:
        one = data_freshness(tables[name], name, expr, as_of, days)
        out = one if out is None else out.unionByName(one)
    return out


def load_completion(log: DataFrame, expected: DataFrame, as_of: str) -> DataFrame:
    """Per expected table: the latest load end and whether a load ended on or after ``as_of``."""
    per = log.groupBy("table_name").agg(F.max("load_end").alias("last_load_end"))
    e, p = expected.select("table_name").distinct().alias("e"), per.alias("p")
    return (e.join(p, F.col("e.table_name").eqNullSafe(F.col("p.table_name")), "left")
            .select("e.table_name", "last_load_end",
                    flag(F.col("last_load_end") >= F.lit(as_of).cast("timestamp_ntz"))
                    .alias("complete")))


def business_day_gate(days: DataFrame, run_days: Sequence[int] = (2, 4),
                      holidays: Sequence[tuple[int, int]] = ((1, 1), (5, 1))) -> DataFrame:
    """Working-day number in the month, the run flag and the prior period per day.

    Working days are Monday to Friday except the listed (month, day)
    holidays, counted over the real calendar from the 1st to the day, so a
    day missing from the input calendar still counts.  The count comes from
    a bounded per-row array (at most 31 dates), not a join.
    """
    d = F.col("day")
    start = F.trunc(d, "month")

    def working(x):
        weekday = F.dayofweek(x)
        ok = (weekday != 1) & (weekday != 7)
        for m, dd in holidays:
            ok = ok & ~((F.month(x) == m) & (F.dayofmonth(x) == dd))
        return ok

    count = F.size(F.filter(F.sequence(start, d), working)).cast("int")
    return days.select(
        "day", count.alias("working_day"),
        (working(d) & count.isin(*run_days)).alias("run"),
        F.date_format(F.add_months(d, -1), "yyyyMM").alias("prior_period"))


def duplicate_row_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows (NULL equal to NULL, lists element-wise) and duplicates per table.

    Grouping on every column counts distinct rows with a partial
    aggregation on the map side; only one row per distinct row is shuffled.
    """
    out = None
    for name, df in tables.items():
        per = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        one = per.agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")) \
                 .select(F.lit(name).alias("table_name"),
                         F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                         F.col("distinct_rows").cast("long"))
        one = one.withColumn("duplicate_rows", F.col("rows") - F.col("distinct_rows"))
        out = one if out is None else out.unionByName(one)
    return out


AUDITED_TABLES = ("tender_events", "freight_charges", "tariff_lines", "material_units",
                  "customer_master")


# --------------------------------------------------------------------------
# Jobs


def input_freshness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = {name: read_table(spark, tables_dir, name) for name, _, _ in FRESHNESS_CHECKS}
    return input_freshness(tables)


def business_day_gate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return business_day_gate(read_table(spark, tables_dir, "ship_calendar"))


def duplicate_row_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_row_audit({n: read_table(spark, tables_dir, n) for n in AUDITED_TABLES})
