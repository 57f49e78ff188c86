"""Tender acceptance: from raw tender events to weekly carrier scorecards.

A *tender* offers a load to a carrier; the carrier answers with an accept,
reject or cancel.  The event log repeats offers, ties them on time, answers
late and holds exact duplicate rows.  :func:`resolve_tenders` reduces each
carrier, service and load to its earliest offer and latest response (all
tied rows kept), with the calendar week of the ship date; every scorecard
is an aggregate of those resolved rows.

Scale notes.  The event log is the largest table.  Resolution shuffles it
once, hash-partitioned on (carrier_id, load_id): the exact-duplicate
removal and the per-tender window both run inside that partitioning, so
the plan has a single exchange before the window.  The load id spreads the
rows of the carrier that holds a tenth of the log.  The calendar (one row
per day) and the code mappings are bounded reference data: the calendar
is broadcast, the mappings are literal expressions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightline.functions import codes
from freightline.functions.columns import concat_key, flag, safe_ratio, values_digest
from freightline.functions.dates import hours_between, iso_week_key, iso_week_label
from freightline.operators.graph import connected_components
from freightline.operators.relational import rows_at_extremes, top_per_group
from freightline.sources.buckets import BucketedTable
from freightline.sources.sinks import keep, overwrite_table, table_dir
from freightline.sources.tables import (
    TENDER_EVENTS_SCHEMA, conform_to_schema, read_table, table_path,
)

TENDER_KEYS = ("carrier_id", "service", "load_id")
COST_COLUMNS = ("total_cost", "line_haul", "fuel", "accessorial", "auction",
                "carrier_mix", "unsourced")

FACT_COLUMNS = ("load_id", "carrier_id", "service", "event_type", "event_ts", "is_offer",
                "total_count", "accept_count", "ship_date", "week_start", "year", "week",
                "weekly_award")
#: The stored columns that the fact shows or is resolved by, besides the service.
FACT_INPUTS = ("load_id", "carrier_id", "event_type", "event_ts", "ship_date", "weekly_award")


# --------------------------------------------------------------------------
# Row-level steps


def is_offer(event_type: str = "event_type") -> Column:
    """Offers are exactly TENDFRST or TENDOTHER; anything else, NULL included, responds."""
    return flag(F.col(event_type).isin(*codes.OFFER_TYPES))


def remap_services(events: DataFrame, mapping=codes.SERVICE_REMAP,
                   service: str = "service", ship_date: str = "ship_date") -> DataFrame:
    """Replace retired service codes from their effective ship date on.

    ``mapping`` holds (old, new, valid_from) entries; it is compiled into
    one CASE expression, so no join is needed.  Rows with a NULL ship date
    keep their code.
    """
    expr = None
    for old, new, valid_from in mapping:
        cond = (F.col(service) == old) & (F.col(ship_date) >= F.lit(valid_from))
        expr = F.when(cond, F.lit(new)) if expr is None else expr.when(cond, F.lit(new))
    if expr is None:
        return events
    return events.withColumn(service, expr.otherwise(F.col(service)))


def remap_service_codes(events: DataFrame, mapping=codes.SERVICE_REMAP) -> DataFrame:
    """Each event with its stored and its effective service code."""
    out = events.select("load_id", "carrier_id", "event_ts", "ship_date",
                        F.col("service").alias("original_service"), F.col("service"))
    out = remap_services(out, mapping)
    return out.select("load_id", "carrier_id", "event_ts", "ship_date",
                      "original_service", "service")


def distinct_events(events: DataFrame) -> DataFrame:
    """Exact duplicate events count once.

    The rows are first hash-partitioned on (carrier_id, load_id); duplicates
    share those values, so the de-duplication runs without another shuffle,
    and the per-tender window downstream reuses the same partitioning.
    """
    return events.repartition("carrier_id", "load_id").dropDuplicates()


def resolve_ties(events: DataFrame, keys: Sequence[str] = TENDER_KEYS) -> DataFrame:
    """Rows at the earliest offer time and at the latest response time of each tender."""
    return rows_at_extremes(events, keys, "event_ts", is_offer(), F.lit(True))


def attach_calendar(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Week start, year and week of the ship date from the calendar.

    The output ship date is the calendar's, so every calendar column is NULL
    when the day is missing from the calendar.  The calendar has one row per
    day, a bounded table, and is broadcast.
    """
    cal = calendar.select(F.col("day").alias("_day"), "week_start", "year", "week")
    return (df.join(F.broadcast(cal), df["ship_date"] == cal["_day"], "left")
              .withColumn("ship_date", F.col("_day")).drop("_day"))


def resolve_tenders(events: DataFrame, calendar: DataFrame,
                    mapping=codes.SERVICE_REMAP) -> DataFrame:
    """Earliest offer and latest response per carrier, service and load, with all event columns."""
    ev = remap_services(distinct_events(events), mapping)
    resolved = resolve_ties(ev)
    resolved = resolved.withColumns({
        "is_offer": is_offer(),
        "total_count": F.when(is_offer(), 1).otherwise(0),
        "accept_count": F.when(flag(F.col("event_type") == codes.ACCEPT), 1).otherwise(0),
    })
    return attach_calendar(resolved, calendar)


def tender_fact(events: DataFrame, calendar: DataFrame, mapping=codes.SERVICE_REMAP) -> DataFrame:
    """The tender fact: resolved rows with calendar week and award."""
    return resolve_tenders(events, calendar, mapping).select(*FACT_COLUMNS)


def postal_prefix(country: str = "country_to", postal: str = "postal_final") -> Column:
    """First 6 characters of a Canadian postal code, first 5 of a US one, else NULL."""
    c, p = F.col(country), F.col(postal)
    return F.when(c == "CA", F.substring(p, 1, 6)).when(c == "US", F.substring(p, 1, 5))


def with_lanes(df: DataFrame, cutover: dt.date = codes.LANE_CUTOVER) -> DataFrame:
    """Add ``lane`` and ``detail_lane``.

    Before the cut-over, customer loads are laned by origin site and the
    postal prefix; otherwise by origin and destination site.  The detail
    lane uses locations from the cut-over on.  A NULL part gives a NULL lane.
    """
    before = flag(F.col("ship_date") < F.lit(cutover))
    on_after = flag(F.col("ship_date") >= F.lit(cutover))
    lane = F.when(before & flag(F.col("freight_type") == "CUSTOMER"),
                  concat_key("origin_site", postal_prefix())) \
            .otherwise(concat_key("origin_site", "dest_site"))
    return (df.withColumn("lane", lane)
              .withColumn("detail_lane", F.when(on_after,
                          concat_key("origin_location", "dest_location"))
                          .otherwise(F.col("lane"))))


# --------------------------------------------------------------------------
# Weekly scorecards


def _single_customer() -> Column:
    lo, hi = F.min("customer_id"), F.max("customer_id")
    return F.when(lo.isNull(), F.lit(None).cast("string")).when(lo != hi, F.lit("*")).otherwise(lo)


def acceptance_kpis(weekly: DataFrame) -> DataFrame:
    """Rejects, rates, expected volume and acceptance against award.

    expected_volume = min(award, offers), or offers when the award is NULL;
    a zero divisor gives NULL.
    """
    total, accept, award = F.col("total_count"), F.col("accept_count"), F.col("award")
    expected = F.when(award.isNull(), total.cast("decimal(38,4)")) \
                .otherwise(F.least(award.cast("decimal(38,4)"), total.cast("decimal(38,4)")))
    return (weekly
            .withColumn("reject_count", total - accept)
            .withColumn("accept_percent", safe_ratio(accept, total))
            .withColumn("reject_percent", safe_ratio(F.col("reject_count"), total))
            .withColumn("expected_volume", expected.cast("decimal(38,4)"))
            .withColumn("rejects_below_award",
                        F.greatest(F.lit(0).cast("decimal(38,4)"),
                                   F.col("expected_volume") - accept).cast("decimal(38,4)"))
            .withColumn("weekly_tac", safe_ratio(accept, F.col("expected_volume"))))


SCORECARD_COLUMNS = ("carrier_id", "service", "lane", "week_start", "customer_id",
                     "total_count", "accept_count", "reject_count", "accept_percent",
                     "reject_percent", "award", "expected_volume", "rejects_below_award",
                     "weekly_tac")


def _weekly(resolved: DataFrame, keys: Sequence[str], award: Column,
            having: Column | None = None) -> DataFrame:
    lanes = with_lanes(resolved)
    keep = F.col("week_start").isNotNull()
    for k in ("lane", "detail_lane"):
        if k in keys:
            keep = keep & F.col(k).isNotNull()
    agg = [F.sum("total_count").alias("total_count"),
           F.sum("accept_count").alias("accept_count"),
           award.alias("award"),
           _single_customer().alias("customer_id")]
    if having is not None:
        agg.append(having.alias("_having"))
    weekly = lanes.filter(keep).groupBy(*keys).agg(*agg).filter(F.col("total_count") > 0)
    if having is not None:
        weekly = weekly.filter("_having").drop("_having")
    return acceptance_kpis(weekly)


def tender_scorecard(resolved: DataFrame) -> DataFrame:
    """Per carrier, service, lane and week with an offer; award is the group's minimum."""
    keys = ["carrier_id", "service", "lane", "week_start"]
    return _weekly(resolved, keys, F.min("weekly_award")).select(*SCORECARD_COLUMNS)


def tender_scorecard_detail(resolved: DataFrame) -> DataFrame:
    """Detail-lane scorecard whose award comes from award events (reason TNRD).

    Groups without an award event are left out.
    """
    keys = ["carrier_id", "service", "lane", "detail_lane", "origin_location",
            "customer_l4_id", "week_start"]
    is_award = flag(F.col("reason_code") == codes.AWARD_REASON)
    out = _weekly(resolved, keys, F.min(F.when(is_award, F.col("weekly_award"))),
                  having=F.max(is_award))
    return out.select(*SCORECARD_COLUMNS, "detail_lane", "origin_location", "customer_l4_id")


def carrier_weekly_tac(scorecard: DataFrame) -> DataFrame:
    """Acceptance per carrier and week across all its lanes."""
    return (scorecard.groupBy("carrier_id", "week_start")
            .agg(F.count(F.lit(1)).alias("lanes"),
                 F.sum("total_count").alias("offers"),
                 F.sum("accept_count").alias("accepts"),
                 F.sum("expected_volume").cast("decimal(38,4)").alias("expected_volume"))
            .withColumn("tac", safe_ratio("accepts", "expected_volume")))


def weekday_tender_counts(resolved: DataFrame) -> DataFrame:
    """Accepts and offers per weekday name of the ship date, per lane and week.

    A weekday with no rows gives NULL, not 0.
    """
    keys = ["carrier_id", "service", "lane", "week_start"]
    lanes = with_lanes(resolved).filter(F.col("lane").isNotNull() & F.col("week_start").isNotNull())
    aggs = [F.sum("total_count").alias("_total")]
    for name, short in codes.WEEKDAYS:
        day = F.col("weekday_name") == name
        aggs.append(F.sum(F.when(day, F.col("accept_count"))).alias(f"accept_{short}"))
        aggs.append(F.sum(F.when(day, F.col("total_count"))).alias(f"offer_{short}"))
    cols = [c for _, s in codes.WEEKDAYS for c in (f"accept_{s}", f"offer_{s}")]
    return (lanes.groupBy(*keys).agg(*aggs).filter(F.col("_total") > 0)
                 .select(*keys, *cols))


def tender_cost_rollup(resolved: DataFrame) -> DataFrame:
    """Cost components summed over first offers (TENDFRST) per lane, detail lane and week."""
    keys = ["carrier_id", "service", "lane", "detail_lane", "week_start"]
    first = with_lanes(resolved).filter(
        (F.col("event_type") == codes.FIRST_OFFER) & F.col("lane").isNotNull()
        & F.col("week_start").isNotNull())
    return first.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in COST_COLUMNS])


def mask_mixed_customers(resolved: DataFrame) -> DataFrame:
    """Customer identity per lane and week, hidden as '*' when several ship-tos mix."""
    keys = ["carrier_id", "service", "lane", "week_start"]
    lanes = with_lanes(resolved).withColumn(
        "_customer_lane", concat_key("origin_site", "dest_location"))
    g = lanes.groupBy(*keys).agg(
        F.count_distinct("customer_id").alias("customers"),
        F.min("customer_id").alias("_id"), F.min("customer_name").alias("_name"),
        F.min("_customer_lane").alias("_lane"))
    mixed = F.col("customers") > 1
    star = F.lit("*")
    return g.select(*keys, "customers",
                    F.when(mixed, star).otherwise(F.col("_id")).alias("customer_id"),
                    F.when(mixed, star).otherwise(F.col("_name")).alias("customer_name"),
                    F.when(mixed, star).otherwise(F.col("_lane")).alias("customer_lane"))


def complete_week_flags(fact: DataFrame, as_of: str = "2019-12-30") -> DataFrame:
    """Whether each week is complete relative to ``as_of``.

    A week is complete when it is NULL or older than the newest week, or
    when the newest week starts exactly on ``as_of``.  The newest week is a
    scalar subquery over the per-week counts (one row per week), evaluated
    once, so no join is needed.
    """
    weeks = fact.groupBy("week_start").agg(F.count(F.lit(1)).alias("rows"))
    newest = weeks.agg(F.max("week_start")).scalar()
    as_of_d = F.lit(as_of).cast("date")
    return weeks.select("week_start",
                        (F.col("week_start").isNull() | (F.col("week_start") < newest)
                         | flag(newest == as_of_d)).alias("complete"),
                        "rows")


def lane_top_carriers(scorecard: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` carriers accepting most loads on each lane."""
    per = scorecard.groupBy("lane", "carrier_id").agg(
        F.sum("accept_count").alias("accepts"), F.sum("total_count").alias("offers"))
    ranked = top_per_group(per, ["lane"], [F.col("accepts").desc(), F.col("offers").desc(),
                                           F.col("carrier_id").asc()], k)
    return ranked.select("lane", F.col("rank").cast("int"), "carrier_id", "accepts", "offers")


def carrier_reject_ranking(scorecard: DataFrame, k: int = 5) -> DataFrame:
    """Per week, the ``k`` carriers with most rejections below award."""
    per = scorecard.groupBy("week_start", "carrier_id").agg(
        F.sum(F.coalesce("rejects_below_award", F.lit(0))).cast("decimal(38,4)").alias("rejects"))
    ranked = top_per_group(per, ["week_start"], [F.col("rejects").desc(),
                                                 F.col("carrier_id").asc()], k)
    return ranked.select("week_start", F.col("rank").cast("int"), "carrier_id", "rejects")


# --------------------------------------------------------------------------
# Response latency


def tender_latencies(events: DataFrame) -> DataFrame:
    """Hours from earliest offer to latest response per tender with both sides.

    The resolved rows are exactly the rows at those two times, so the
    latency is the difference of the group's extremes: one aggregation with
    map-side partial results, no window and no de-duplication needed.
    """
    keep = F.col("event_ts").isNotNull()
    for k in TENDER_KEYS:
        keep = keep & F.col(k).isNotNull()
    per = (events.filter(keep).groupBy(*TENDER_KEYS)
           .agg(F.min(F.when(is_offer(), F.col("event_ts"))).alias("_first"),
                F.max(F.when(~is_offer(), F.col("event_ts"))).alias("_last")))
    return (per.filter(F.col("_first").isNotNull() & F.col("_last").isNotNull())
               .select(*TENDER_KEYS, hours_between("_first", "_last").alias("latency_hours")))


def tender_response_latency(events: DataFrame) -> DataFrame:
    return (tender_latencies(events).groupBy("carrier_id")
            .agg(F.count(F.lit(1)).alias("tenders"),
                 F.avg("latency_hours").alias("mean_hours"),
                 F.max("latency_hours").alias("max_hours")))


def approx_response_latency_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile latency per carrier.

    ``percentile_approx`` keeps a bounded sketch per carrier and merges
    partial sketches across tasks; its rank error is at most n / accuracy.
    """
    q = F.percentile_approx("latency_hours", [0.5, 0.9, 0.99], accuracy)
    return (tender_latencies(events).groupBy("carrier_id")
            .agg(F.count(F.lit(1)).alias("tenders"), q.alias("_q"))
            .select("carrier_id", "tenders", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def approx_lane_load_counts(resolved: DataFrame, bits: int = 14) -> DataFrame:
    """Approximate distinct loads and exact offers per lane and week.

    The sketch is exact for small groups, where one load more or less is a
    large relative error, and within about 1% at 2**14 registers.
    """
    lanes = with_lanes(resolved).filter(F.col("lane").isNotNull() & F.col("week_start").isNotNull())
    return lanes.groupBy("lane", "week_start").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("load_id", bits)).alias("loads"),
        F.sum("total_count").cast("long").alias("offers"))


def approx_heavy_lanes(resolved: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Lanes with at least ``min_share`` of all offers.

    Per-lane counts are exact (a partial aggregation); the overall count is
    a scalar subquery over those counts, which reuses their shuffle.
    """
    offers = with_lanes(resolved).filter(F.col("is_offer") & F.col("lane").isNotNull())
    per = offers.groupBy("lane").agg(F.count(F.lit(1)).alias("offers"))
    total = per.agg(F.sum("offers")).scalar()
    return (per.filter(F.col("offers") >= total * F.lit(min_share))
               .select("lane", "offers", (F.col("offers") / total).alias("share")))


# --------------------------------------------------------------------------
# Week keys and dashboards


def iso_week_keys(events: DataFrame) -> DataFrame:
    days = events.select("ship_date").filter(F.col("ship_date").isNotNull()).distinct()
    return days.select("ship_date", iso_week_key("ship_date").alias("week_key"),
                       iso_week_label("ship_date").alias("week_label"))


def latest_weeks(df: DataFrame, n: int = 13) -> DataFrame:
    """The ``n`` newest distinct week starts present, with their dense rank (newest 1).

    Ranks only the distinct weeks, a table with one row per week.
    """
    weeks = df.select("week_start").filter(F.col("week_start").isNotNull()).distinct()
    w = Window.orderBy(F.col("week_start").desc())
    return weeks.withColumn("week_rank", F.dense_rank().over(w)).filter(F.col("week_rank") <= n) \
                .withColumn("week_rank", F.col("week_rank").cast("int"))


def carrier_lane_dashboard(detail: DataFrame, n: int = 13) -> DataFrame:
    """Detail-lane scorecard rows of the newest ``n`` weeks, with week key and rank.

    Each scorecard row is unique on its keys, which the output keeps, so the
    projection needs no de-duplication.
    """
    weeks = latest_weeks(detail, n)
    rows = detail.join(F.broadcast(weeks), "week_start")
    return rows.select("carrier_id", "service", "lane", "detail_lane", "origin_location",
                       "customer_l4_id", "week_start",
                       iso_week_key("week_start").alias("week_key"), "week_rank",
                       "total_count", "accept_count", "award", "weekly_tac")


def carrier_shipment_dashboard(resolved: DataFrame, weeks: DataFrame,
                               locations: DataFrame) -> DataFrame:
    """Resolved events of the dashboard weeks with the destination's location.

    Each week joins once (the week list is distinct).  Repeats are dropped by
    all columns of the tender fact, so events that differ only in a column
    which the dashboard doesn't show stay apart.
    """
    ev = (resolved.join(F.broadcast(weeks.select("week_start").distinct()), "week_start")
                  .select(*FACT_COLUMNS, "postal_final").distinct()
                  .select("load_id", "carrier_id", "service", "event_type", "event_ts",
                          "week_start", "postal_final"))
    loc = locations.select(F.col("postal").alias("_postal"), "location_id", "location_name",
                           "state")
    return (ev.join(loc, ev["postal_final"] == loc["_postal"], "left")
              .drop("_postal"))


# --------------------------------------------------------------------------
# Parties, ingest and networks


def carrier_name_mapping(events: DataFrame) -> DataFrame:
    """Each carrier's most frequent trimmed, upper-cased name (ties: smaller name)."""
    names = events.select("carrier_id", F.upper(F.trim("carrier_name")).alias("canonical_name")) \
                  .filter(F.col("canonical_name").isNotNull())
    counts = names.groupBy("carrier_id", "canonical_name").agg(F.count(F.lit(1)).alias("_n"))
    best = top_per_group(counts, ["carrier_id"], [F.col("_n").desc(),
                                                  F.col("canonical_name").asc()], 1)
    return best.select("carrier_id", "canonical_name")


def canonical_parties(events: DataFrame, mapping: DataFrame) -> DataFrame:
    """Stored carrier id and name pairs with the mapping's canonical name."""
    pairs = events.select("carrier_id", "carrier_name").distinct()
    return (pairs.join(mapping, "carrier_id", "left")
                 .select("carrier_id", "carrier_name",
                         F.coalesce("canonical_name", "carrier_name").alias("canonical_name")))


def usable_event(load_id: str = "load_id") -> Column:
    return (F.col(load_id).isNotNull() & F.col("carrier_id").isNotNull()
            & F.col("event_ts").isNotNull() & flag(F.col(load_id).rlike("^[0-9]{9}$")))


def split_tender_events(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean distinct rows, quarantined rows) of a raw tender extract."""
    typed = conform_to_schema(raw, TENDER_EVENTS_SCHEMA)
    ok = usable_event()
    return typed.filter(ok).dropDuplicates(), typed.filter(~ok)


def lane_network_components(events: DataFrame) -> DataFrame:
    """Locations grouped into networks connected by tendered lanes."""
    links = events.select(F.col("origin_location").alias("src"),
                          F.col("dest_location").alias("dst"))
    comp = connected_components(links)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(
        F.col("vertex").alias("location_id"), "component", "size")


def compact_events(events: DataFrame, mapping=codes.SERVICE_REMAP) -> DataFrame:
    """Usable events with the effective service and only the columns that the fact needs.

    A digest stands for all other columns and the stored service, so exact
    duplicates, and only they, are still equal.
    """
    usable = F.col("event_ts").isNotNull()
    for k in TENDER_KEYS:
        usable = usable & F.col(k).isNotNull()
    others = values_digest(*[c for c in events.columns if c not in FACT_INPUTS])
    return remap_services(events.filter(usable).withColumn("other_values", others), mapping) \
        .select(*FACT_INPUTS, "service", "other_values")


def upsert_tender_fact(fact: DataFrame, history: DataFrame, batch: DataFrame,
                       calendar: DataFrame, mapping=codes.SERVICE_REMAP) -> DataFrame:
    """Merge a batch of events into the tender fact that was built from ``history``.

    Only tenders (carrier, effective service, load) present in the batch are
    rebuilt, from their earlier events plus the batch; every other tender
    keeps its fact rows.  Because exact duplicate events count once,
    replaying a batch gives the same result.

    Events are shuffled in their compact form.  A batch brings mostly new
    tenders, so the few that have earlier events are written first: Spark
    then knows their size and can pick them from the history and the fact
    without a shuffle of either.
    """
    keys = list(TENDER_KEYS)
    earlier, new = (compact_events(e.select(*history.columns), mapping) for e in (history, batch))
    reopened = keep(earlier.select(*keys).join(new.select(*keys).distinct(), keys, "left_semi").distinct(),
                    "reopened_tenders")
    rebuilt = tender_fact(earlier.join(reopened, keys, "left_semi").unionByName(new), calendar, mapping=())
    return fact.join(reopened, keys, "left_anti").select(*fact.columns).unionByName(rebuilt)


# --------------------------------------------------------------------------
# Jobs over a folder of extracts


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tender_events")


def _calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ship_calendar")


def _resolved(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resolve_tenders(_events(spark, tables_dir), _calendar(spark, tables_dir))


def tender_fact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact = tender_fact(_events(spark, tables_dir), _calendar(spark, tables_dir))
    return overwrite_table(fact, table_dir(spark, "tender_fact"))


def resolve_tender_ties_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev = distinct_events(_events(spark, tables_dir))
    return resolve_ties(ev).select(
        "carrier_id", "service", "load_id", "event_type", "event_ts",
        F.when(is_offer(), "offer").otherwise("response").alias("side"))


def remap_service_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return remap_service_codes(_events(spark, tables_dir))


def tender_scorecard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tender_scorecard(_resolved(spark, tables_dir))


def tender_scorecard_detail_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tender_scorecard_detail(_resolved(spark, tables_dir))


def carrier_weekly_tac_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return carrier_weekly_tac(tender_scorecard(_resolved(spark, tables_dir)))


def weekday_tender_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekday_tender_counts(_resolved(spark, tables_dir))


def tender_cost_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tender_cost_rollup(_resolved(spark, tables_dir))


def mask_mixed_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mask_mixed_customers(_resolved(spark, tables_dir))


def complete_week_flags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return complete_week_flags(_resolved(spark, tables_dir))


def lane_top_carriers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lane_top_carriers(tender_scorecard(_resolved(spark, tables_dir)))


def carrier_reject_ranking_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return carrier_reject_ranking(tender_scorecard(_resolved(spark, tables_dir)))


def tender_response_latency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tender_response_latency(_events(spark, tables_dir))


def approx_response_latency_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_response_latency_quantiles(_events(spark, tables_dir))


def approx_lane_load_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_lane_load_counts(_resolved(spark, tables_dir))


def approx_heavy_lanes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_heavy_lanes(_resolved(spark, tables_dir))


def iso_week_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return iso_week_keys(_events(spark, tables_dir))


def carrier_lane_dashboard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    dash = carrier_lane_dashboard(tender_scorecard_detail(_resolved(spark, tables_dir)))
    return overwrite_table(dash, table_dir(spark, "carrier_lane_dashboard"))


def carrier_shipment_dashboard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    resolved = _resolved(spark, tables_dir)
    weeks = latest_weeks(tender_scorecard_detail(resolved))
    locations = read_table(spark, tables_dir, "locations")
    dash = carrier_shipment_dashboard(resolved, weeks, locations)
    return overwrite_table(dash, table_dir(spark, "carrier_shipment_dashboard"))


def canonical_parties_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = _events(spark, tables_dir)
    return canonical_parties(events, carrier_name_mapping(events))


def tender_event_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = spark.read.parquet(table_path(tables_dir, "tender_events"))
    clean, quarantine = split_tender_events(raw)
    overwrite_table(quarantine, table_dir(spark, "tender_events_quarantine"))
    return overwrite_table(clean, table_dir(spark, "tender_events_clean"))


def lane_network_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lane_network_components(_events(spark, tables_dir))


def apply_tender_batch(spark: SparkSession, root: str, batch: DataFrame, calendar: DataFrame,
                       version: int, buckets: int = 64) -> DataFrame:
    """Merge ``batch`` into the tender fact under ``root``.

    ``root/events`` holds all events so far and ``root/fact`` the fact, both
    bucketed by carrier and load.  Only the tenders in the batch are resolved
    again, and only the buckets they lie in are read and written.  Both
    tables skip a version that they already have, so a batch replayed after
    a failure finishes what is missing and changes nothing else.
    """
    keys = ["carrier_id", "load_id"]
    events = BucketedTable(spark, f"{root}/events", batch.schema, keys, buckets)
    fact = BucketedTable(spark, f"{root}/fact", tender_fact(batch.limit(0), calendar).schema, keys, buckets)
    events.append(batch, version)
    if not fact.is_complete(version):
        touched = fact.touched(batch)
        merged = upsert_tender_fact(fact.rows(touched, version), events.rows(touched, version), batch, calendar)
        fact.replace(merged, touched, version)
    return fact.rows()
