"""Tariff snapshots, lane awards and award compliance.

A tariff snapshot lists, per report date, zone pair, carrier, service and
charge, the contracted rate and the weekly award (loads per week).  The
same award repeats on every charge line, so award volumes take the MAX at
the award's own grain before summing over a lane.

Scale notes.  The tariff report attaches a lane total to every line.  The
lane is a function of the award grain, so both the per-award MAX and the
per-lane SUM are windows inside one hash partitioning on
(report_date, lane): one shuffle, no join back.  Compliance groups tender rows
first and then joins one weekly lane award to each group; both sides are
aggregates, so Spark chooses the join and AQE can broadcast the award side
when it proves small at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightline.functions import codes
from freightline.functions.columns import concat_key, flag, is_blank, sum_columns
from freightline.functions.dates import is_monday
from freightline.operators.relational import top_per_group
from freightline.plans.tenders import resolve_tenders
from freightline.sources.sinks import overwrite_partitions, overwrite_table, table_dir
from freightline.sources.tables import read_table

TARIFF_COLUMNS = ("report_date", "origin_zone", "dest_zone", "origin_site", "dest_site",
                  "carrier_id", "service", "charge_code", "rate", "award", "allocation_type")
AWARD_GRAIN = ("report_date", "origin_zone", "dest_zone", "origin_site", "dest_site",
               "carrier_id", "service")


def patch_origin_zone(tariff: DataFrame, window=codes.TARIFF_ZONE_PATCH) -> DataFrame:
    """In the patch window the origin zone is read from the origin site column."""
    start, end = window
    inside = flag((F.col("report_date") >= F.lit(start)) & (F.col("report_date") < F.lit(end)))
    return tariff.withColumn("origin_zone",
                             F.when(inside, F.col("origin_site")).otherwise(F.col("origin_zone")))


def report_lane() -> Column:
    """Report-style lane: site, else zone; the destination also falls back
    when the site is not LIKE 'SF_%'.  Each end is cut to 20 characters."""
    origin = F.when(is_blank("origin_site"), F.col("origin_zone")).otherwise(F.col("origin_site"))
    dest_ok = ~is_blank("dest_site") & flag(F.col("dest_site").like("SF_%"))
    dest = F.when(dest_ok, F.col("dest_site")).otherwise(F.col("dest_zone"))
    return concat_key(F.substring(origin, 1, 20), F.substring(dest, 1, 20))


def compliance_end(site: str, zone: str) -> Column:
    """Compliance-style lane end: site, else zone; '&' removed, right-trimmed, 20 characters."""
    end = F.when(is_blank(site), F.col(zone)).otherwise(F.col(site))
    return F.substring(F.rtrim(F.replace(end, F.lit("&"), F.lit(""))), 1, 20)


def compliance_lane(origin_site: str = "origin_site", origin_zone: str = "origin_zone",
                    dest_site: str = "dest_site", dest_zone: str = "dest_zone") -> Column:
    return concat_key(compliance_end(origin_site, origin_zone),
                      compliance_end(dest_site, dest_zone))


def tariff_report(tariff: DataFrame) -> DataFrame:
    """Every tariff line with its lane and the lane's total award on that date.

    The award total is the SUM over the lane of the MAX award per award
    grain (NULL keys group together); lines with a NULL lane get a NULL
    total.
    """
    t = patch_origin_zone(tariff.select(*TARIFF_COLUMNS)).withColumn("lane", report_lane())
    lane_w = Window.partitionBy("report_date", "lane")
    grain_w = Window.partitionBy("report_date", "lane", *AWARD_GRAIN[1:])
    first_w = grain_w.orderBy(F.col("award").desc_nulls_last())
    t = (t.repartition("report_date", "lane")
          .withColumn("_max", F.max("award").over(grain_w))
          .withColumn("_first", F.row_number().over(first_w) == 1)
          .withColumn("lane_award", F.sum(F.when(F.col("_first"), F.col("_max"))).over(lane_w)))
    return t.select(*TARIFF_COLUMNS, "lane",
                    F.when(F.col("lane").isNotNull(), F.col("lane_award"))
                     .cast("decimal(38,4)").alias("lane_award"))


def lane_award_volume(tariff: DataFrame) -> DataFrame:
    """Award volume and carrier count per lane and report date."""
    t = patch_origin_zone(tariff.select(*TARIFF_COLUMNS)).withColumn("lane", report_lane()) \
        .filter(F.col("lane").isNotNull())
    per = t.groupBy("lane", *AWARD_GRAIN).agg(F.max("award").alias("_m"))
    return per.groupBy("lane", "report_date").agg(
        F.sum("_m").cast("decimal(38,4)").alias("award_volume"),
        F.count_distinct("carrier_id").alias("carriers"))


def align_report_week(tariff: DataFrame, calendar: DataFrame) -> DataFrame:
    """report_week: the date itself on Mondays, else its calendar week start,
    else (not in the calendar) the date unchanged.  The calendar is broadcast."""
    cal = calendar.select(F.col("day").alias("_day"), F.col("week_start").alias("_ws"))
    j = tariff.join(F.broadcast(cal), tariff["report_date"] == cal["_day"], "left")
    week = F.when(is_monday("report_date"), F.col("report_date")) \
            .otherwise(F.coalesce(F.col("_ws"), F.col("report_date")))
    return j.withColumn("report_week", week).drop("_day", "_ws")


def weekly_lane_awards(tariff: DataFrame, calendar: DataFrame) -> DataFrame:
    """Award per compliance lane, week, carrier and service.

    Of several report dates in a week, each lane, carrier and service takes
    the latest on which it is listed itself.  The award is the SUM over
    zone and site pairs of the MAX award per lane, week, carrier (characters
    3-10 of the tariff carrier id) and service.
    """
    t = align_report_week(tariff.select(*TARIFF_COLUMNS), calendar)
    t = t.withColumns({"lane": compliance_lane(),
                       "carrier8": F.substring("carrier_id", 3, 8)})
    keys = ["lane", "report_week", "carrier8", "service"]
    per = t.groupBy(*keys, "report_date", "origin_zone", "dest_zone", "origin_site", "dest_site") \
           .agg(F.max("award").alias("_m"))
    per_date = per.groupBy(*keys, "report_date").agg(F.sum("_m").cast("decimal(38,4)").alias("award"))
    return per_date.groupBy(*keys).agg(F.max_by("award", "report_date").alias("award"))


COMPLIANCE_KEYS = ("lane", "week_start", "carrier_id", "service")


def with_award(rows: DataFrame, awards: DataFrame) -> DataFrame:
    """Rows with the award of their lane, week, carrier and service, NULL where there is none."""
    keyed = awards.select("lane", F.col("report_week").alias("week_start"),
                          F.col("carrier8").alias("carrier_id"), "service", "award")
    return rows.join(keyed, list(COMPLIANCE_KEYS), "left")


def award_detail(resolved: DataFrame, awards: DataFrame) -> DataFrame:
    """Resolved tender rows with their lane's weekly award and labelled blank zones.

    Blank zones ('', NULL or the text 'NULL') read 'Undefined'.
    """
    undefined = ("", "NULL")
    return (with_award(resolved, awards)
              .withColumn("origin_zone_label",
                          F.when(is_blank("origin_zone", undefined), "Undefined")
                           .otherwise(F.col("origin_zone")))
              .withColumn("dest_zone_label",
                          F.when(is_blank("dest_zone", undefined), "Undefined")
                           .otherwise(F.col("dest_zone")))
              .withColumn("event_key", F.concat_ws("|", "load_id", F.col("event_ts").cast("string"),
                                                   F.coalesce("event_type", F.lit("")))))


def award_compliance(resolved: DataFrame, awards: DataFrame) -> DataFrame:
    """Offers, accepts, award and expected volume per lane, week, carrier and service.

    Daily allocation expects, per weekday, min(cap, that day's offers) where
    a NULL cap means no cap and NULL offers add 0; other allocation types
    expect min(award, offers) (a NULL award is no cap); a NULL type expects
    NULL.  The shortfall max(0, expected - accepts) is NULL for Daily and
    NULL types.
    """
    aggs = [F.sum("total_count").alias("offers"), F.sum("accept_count").alias("accepts"),
            F.min("allocation_type").alias("allocation_type")]
    for name, short in codes.WEEKDAYS:
        aggs.append(F.sum(F.when(F.col("weekday_name") == name, F.col("total_count")))
                     .alias(f"_offers_{short}"))
        aggs.append(F.max(f"cap_{short}").alias(f"_cap_{short}"))
    g = with_award(resolved.groupBy(*COMPLIANCE_KEYS).agg(*aggs).filter(F.col("offers") > 0), awards)
    daily_terms = []
    for _, short in codes.WEEKDAYS:
        offers_d = F.coalesce(F.col(f"_offers_{short}"), F.lit(0))
        cap = F.col(f"_cap_{short}")
        daily_terms.append(F.when(cap.isNull(), offers_d).otherwise(F.least(cap, offers_d)))
    daily = sum_columns(*daily_terms).cast("decimal(38,4)")
    offers = F.col("offers").cast("decimal(38,4)")
    weekly = F.when(F.col("award").isNull(), offers) \
              .otherwise(F.least(F.col("award").cast("decimal(38,4)"), offers))
    alloc = F.col("allocation_type")
    expected = (F.when(alloc.isNull(), F.lit(None))
                 .when(alloc == "Daily", daily).otherwise(weekly)).cast("decimal(38,4)")
    g = g.withColumn("expected_volume", expected)
    shortfall = F.when(alloc.isNull() | (alloc == "Daily"), F.lit(None)).otherwise(
        F.greatest(F.lit(0).cast("decimal(38,4)"), F.col("expected_volume") - F.col("accepts")))
    return g.select(*COMPLIANCE_KEYS, "offers", "accepts",
                    F.col("award").cast("decimal(38,4)").alias("award"), "allocation_type",
                    "expected_volume", shortfall.cast("decimal(38,4)").alias("shortfall"))


def award_detail_with_summary(detail: DataFrame, summary: DataFrame,
                              min_award: float = 0.02) -> DataFrame:
    """Detail rows with their group's totals on exactly one row per group.

    The totals go to the row with the smallest event key of each lane, week,
    carrier and service (one row even when keys tie), and only when the
    group's award exceeds ``min_award``, so summing the detail counts each
    group's totals once.
    """
    w = Window.partitionBy(*COMPLIANCE_KEYS).orderBy("event_key", "event_type")
    d = detail.withColumn("_first", F.row_number().over(w) == 1)
    s = summary.select(*[F.col(k).alias(f"_{k}") for k in COMPLIANCE_KEYS],
                       F.col("offers").alias("group_offers"),
                       F.col("accepts").alias("group_accepts"),
                       F.col("award").alias("group_award"),
                       F.col("expected_volume").alias("group_expected_volume"),
                       F.col("shortfall").alias("group_shortfall")) \
               .filter(F.col("group_award") > F.lit(min_award))
    cond = [d[k] == s[f"_{k}"] for k in COMPLIANCE_KEYS] + [d["_first"]]
    return d.join(s, cond, "left").drop("_first", *[f"_{k}" for k in COMPLIANCE_KEYS])


def award_shortfall_ranking(compliance: DataFrame, k: int = 10) -> DataFrame:
    per = compliance.groupBy("week_start", "carrier_id").agg(
        F.coalesce(F.sum("shortfall"), F.lit(0)).cast("decimal(38,4)").alias("shortfall_total"),
        F.count(F.lit(1)).alias("lanes"))
    ranked = top_per_group(per, ["week_start"], [F.col("shortfall_total").desc(),
                                                 F.col("carrier_id").asc()], k)
    return ranked.select("week_start", F.col("rank").cast("int"), "carrier_id",
                         "shortfall_total", "lanes")


def write_tariff_snapshot(report: DataFrame, path: str) -> DataFrame:
    """Replace the report dates present in ``report``, keep every other date."""
    return overwrite_partitions(report, path, "report_date")


# --------------------------------------------------------------------------
# Jobs


def _tariff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tariff_lines")


def _calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ship_calendar")


def _tenders_and_awards(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Resolved tender rows with their compliance lane, and the weekly lane awards."""
    cal = _calendar(spark, tables_dir)
    resolved = resolve_tenders(read_table(spark, tables_dir, "tender_events"), cal)
    return (resolved.withColumn("lane", compliance_lane()),
            weekly_lane_awards(_tariff(spark, tables_dir), cal))


def tariff_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overwrite_table(tariff_report(_tariff(spark, tables_dir)),
                           table_dir(spark, "tariff_report"))


def lane_award_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lane_award_volume(_tariff(spark, tables_dir))


def align_report_week_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = align_report_week(_tariff(spark, tables_dir), _calendar(spark, tables_dir))
    return out.select("report_date", "carrier_id", "service", "origin_zone", "dest_zone",
                      "report_week")


def award_compliance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return award_compliance(*_tenders_and_awards(spark, tables_dir))


def award_detail_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overwrite_table(award_detail(*_tenders_and_awards(spark, tables_dir)),
                           table_dir(spark, "award_detail"))


def award_detail_with_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = _tenders_and_awards(spark, tables_dir)
    return award_detail_with_summary(award_detail(*inputs), award_compliance(*inputs))


def award_shortfall_ranking_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return award_shortfall_ranking(award_compliance(*_tenders_and_awards(spark, tables_dir)))
