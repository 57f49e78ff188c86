"""Shipment events: the on-time hub, per-event labels and on-time rates.

Shipment events carry a shipment id ('00' + load id), a transport stage and
a sequence number, with dates held as 'yyyyMMdd' text and clock times in
two formats.  Everything here is keyed by load or shipment, so the events
are hash-partitioned on load id once and the per-load window and the
per-load joins reuse that partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightline.functions.columns import (
    bucketize, digits_only, flag, normalize_clock, strip_leading_zero,
)
from freightline.functions.dates import parse_date, week_monday
from freightline.plans.costs import auction_loads
from freightline.sources.sinks import overwrite_table, table_dir
from freightline.sources.tables import conform_to_schema, read_table

EVENT_KEYS = ("shipment_id", "stage", "event_seq")


def shipment_load_id(shipment_id: str = "shipment_id") -> Column:
    """The load id is the last 9 characters of the shipment id."""
    return F.right(F.col(shipment_id), F.lit(9))


def appointment_span(events: DataFrame) -> DataFrame:
    """First and last non-NULL event time of the row's load and stage, on every row."""
    ev = events.withColumn("load_id", shipment_load_id())
    w = Window.partitionBy("load_id", "stage")
    return (ev.repartition("load_id")
              .withColumn("first_event_ts", F.min("event_time").over(w))
              .withColumn("last_event_ts", F.max("event_time").over(w)))


def _empty(c: str) -> Column:
    return flag(F.col(c) == "")


def shipment_metrics(events: DataFrame) -> DataFrame:
    """Per-event labels: freight class, ship clock, measurability, distance band, case flag.

    NULL is not '' in the measurability tests.  Identical output rows merge.
    """
    customer = flag(F.col("ship_to").rlike("^[0-9]"))
    freight_class = F.when(customer, "CUSTOMER").otherwise("INTERPLANT")
    arrival = F.when(_empty("actual_delivery") & (_empty("first_appointment") | _empty("requested_date")),
                     0).otherwise(1)
    loading = F.when(_empty("load_ready") & _empty("load_end"), 0).otherwise(1)
    band = bucketize("distance", [250, 500, 1000], ["< 250", "250 - 499", "500 - 1000", "> 1000"])
    out = events.select(
        *EVENT_KEYS, shipment_load_id().alias("load_id"),
        freight_class.alias("freight_class"),
        normalize_clock("ship_time").alias("ship_clock"),
        arrival.alias("arrival_measurable"),
        F.when(customer, 0).otherwise(arrival).alias("interplant_measurable"),
        loading.alias("loading_measurable"),
        band.alias("distance_band"),
        F.when(_empty("child_shipment"), "").otherwise(F.col("shipment_id")).alias("case_flag"))
    return out.distinct()


HUB_SCHEMA = T.StructType([
    T.StructField("shipment_id", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("event_seq", T.IntegerType()),
    T.StructField("load_id", T.StringType()),
    T.StructField("carrier_number", T.LongType()),
    T.StructField("order_ts", T.TimestampType()),
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("first_event_ts", T.TimestampNTZType()),
    T.StructField("last_event_ts", T.TimestampNTZType()),
    T.StructField("auction", T.StringType()),
    T.StructField("max_total_cost", T.DecimalType(18, 2)),
    T.StructField("max_line_haul", T.DecimalType(18, 2)),
    T.StructField("primary", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampType()),
])


def on_time_hub(events: DataFrame, charges: DataFrame, tenders: DataFrame,
                as_of: str = "2020-01-06 00:00:00", min_award: float = 0.01) -> DataFrame:
    """Shipment event fact with load keys, timestamps, span, auction flag and tender cost.

    One row per shipment event.  Tender facts are aggregated per load (cost
    maxima) and per load and carrier (award) before joining, so the joins
    never multiply event rows.  A carrier is primary when its award exceeds
    ``min_award``.
    """
    ev = appointment_span(events)
    ev = ev.withColumns({
        "carrier_number": F.when(digits_only("carrier_id"), F.col("carrier_id").try_cast("long")),
        "order_ts": F.try_to_timestamp(F.concat("order_date", F.lit(" "), "order_time"),
                                       F.lit("yyyyMMdd HHmmss")),
        "_carrier": strip_leading_zero("carrier_id"),
    })
    auctions = auction_loads(charges).select("load_id", F.col("auction").alias("_auction"))
    per_load = tenders.groupBy("load_id").agg(F.max("total_cost").alias("max_total_cost"),
                                              F.max("line_haul").alias("max_line_haul"))
    per_carrier = tenders.groupBy("load_id", F.col("carrier_id").alias("_carrier")) \
                         .agg(F.max("weekly_award").alias("_award"))
    out = (ev.join(auctions, "load_id", "left")
             .join(per_load, "load_id", "left")
             .join(per_carrier, ["load_id", "_carrier"], "left"))
    out = out.withColumns({
        "auction": F.coalesce("_auction", F.lit("N")),
        "primary": F.when(flag(F.col("_award") > F.lit(min_award)), 1).otherwise(0),
        "loaded_at": F.lit(as_of).cast("timestamp"),
    })
    return conform_to_schema(out, HUB_SCHEMA)


def shipment_endpoints(events: DataFrame, tenders: DataFrame, locations: DataFrame) -> DataFrame:
    """Where each shipment event's load starts and ends, and its planned end at either boundary.

    The origin is the tender's origin zone where that names a site
    ('SF_...'), else the ship-from site of the origin location.  The
    destination is the ship-to customer, or for transport between plants the
    name of the destination location.  The planned end shows on the first
    and on the last event of a load and stage only, so each counts once in a
    sum; ties go by sequence number.
    """
    per_load = tenders.groupBy("load_id").agg(
        *[F.min(c).alias(c) for c in ("origin_zone", "origin_location", "dest_location")])
    places = locations.groupBy("location_id").agg(F.min("ship_from_site").alias("site"),
                                                  F.min("location_name").alias("name"))
    place = lambda c, value: places.select(F.col("location_id").alias(c), F.col(value).alias(f"_{value}"))
    ends = (per_load.join(place("origin_location", "site"), "origin_location", "left")
                    .join(place("dest_location", "name"), "dest_location", "left")
                    .select("load_id", "_name", F.when(F.col("origin_zone").startswith("SF_"), F.col("origin_zone"))
                            .otherwise(F.col("_site")).alias("origin")))
    order = [F.col(c) for c in ("event_time", "event_seq", "planned_end")]
    group = Window.partitionBy("load_id", "stage")
    at = lambda by: F.when(F.row_number().over(group.orderBy(*by)) == 1, F.col("planned_end"))
    marked = events.withColumn("load_id", shipment_load_id()).withColumns({
        "first_planned_end": at([c.asc_nulls_last() for c in order]),
        "last_planned_end": at([c.desc_nulls_last() for c in order])})
    return marked.join(ends, "load_id", "left").select(
        *EVENT_KEYS, "load_id", "origin",
        F.when(flag(F.col("ship_to").rlike("^[0-9]")), F.col("ship_to")).otherwise(F.col("_name")).alias("destination"),
        "first_planned_end", "last_planned_end")


def measured_shipments(events: DataFrame) -> DataFrame:
    """Per shipment: earliest appointment, latest delivery and carrier, when both dates read."""
    per = events.groupBy("shipment_id").agg(
        F.min(parse_date("first_appointment")).alias("appointment"),
        F.max(parse_date("actual_delivery")).alias("delivered"),
        F.min("carrier_id").alias("carrier_id"))
    return per.filter(F.col("appointment").isNotNull() & F.col("delivered").isNotNull())


def on_time_rates(shipments: DataFrame) -> DataFrame:
    """On-time rate per carrier and appointment week from measured shipments."""
    return (shipments.withColumn("week_start", week_monday("appointment"))
            .groupBy("carrier_id", "week_start")
            .agg(F.count(F.lit(1)).alias("shipments"),
                 F.count_if(F.col("delivered") <= F.col("appointment")).alias("on_time"))
            .withColumn("on_time_pct", F.lit(100.0) * F.col("on_time") / F.col("shipments")))


def customer_groups(customers: DataFrame, rules: DataFrame) -> DataFrame:
    """Adds ``customer_group`` to customers (customer_name, account) by ordered name prefixes.

    ``rules`` has priority, prefix and customer_group; the first rule whose prefix
    starts the name applies.  A rule without a group stands for the customer's account.
    Names without a rule stay as they are.
    """
    lengths = rules.agg(F.array_sort(F.collect_set(F.length("prefix")))).scalar()
    names = customers.select("customer_name").filter("customer_name is not null").distinct()
    starts = (names.withColumn("_lengths", lengths).select("customer_name", F.explode("_lengths").alias("_length"))
              .select("customer_name", F.substring("customer_name", F.lit(1), F.col("_length")).alias("prefix")))
    first = starts.join(rules, "prefix").groupBy("customer_name").agg(
        F.min(F.struct("priority", "customer_group")).alias("_rule"))
    return customers.join(first, "customer_name", "left").withColumn(
        "customer_group", F.when(F.col("_rule").isNull(), F.col("customer_name"))
        .otherwise(F.coalesce("_rule.customer_group", "account"))).drop("_rule")


def customer_group_on_time(events: DataFrame, tenders: DataFrame, rules: DataFrame) -> DataFrame:
    """Monthly deliveries per customer group: shipments on time and late, and days late."""
    known = (events.groupBy("shipment_id").agg(
                 F.min(parse_date("first_appointment")).alias("appointment"),
                 F.max(parse_date("actual_delivery")).alias("delivered"),
                 F.min(F.when(F.col("ship_to").rlike("^[0-9]"), F.col("ship_to"))).alias("customer_id"))
             .dropna(subset=["appointment", "delivered", "customer_id"]))
    # Added up per customer first, so that the names join few rows.
    late = F.col("delivered") > F.col("appointment")
    per = known.groupBy("customer_id", F.trunc("appointment", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("shipments"), F.count_if(late).alias("late"),
        F.sum(F.when(late, F.date_diff("delivered", "appointment")).otherwise(0)).alias("days_late"))
    names = tenders.groupBy("customer_id").agg(F.min("customer_name").alias("customer_name"),
                                               F.min("customer_l4_name").alias("account"))
    total = per.join(customer_groups(names, rules), "customer_id", "left").groupBy("customer_group", "month").agg(
        *[F.sum(c).alias(c) for c in ("shipments", "late", "days_late")])
    return total.select("customer_group", "month", "shipments", (F.col("shipments") - F.col("late")).alias("on_time"), "late",
                        (F.lit(100.0) * F.col("late") / F.col("shipments")).alias("late_pct"), "days_late")


def on_time_by_carrier_week(events: DataFrame) -> DataFrame:
    return on_time_rates(measured_shipments(events))


# --------------------------------------------------------------------------
# Jobs


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shipment_events")


def appointment_span_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return appointment_span(_events(spark, tables_dir)).select(
        *EVENT_KEYS, "load_id", "first_event_ts", "last_event_ts")


def shipment_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overwrite_table(shipment_metrics(_events(spark, tables_dir)),
                           table_dir(spark, "shipment_metrics"))


def on_time_hub_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    hub = on_time_hub(_events(spark, tables_dir),
                      read_table(spark, tables_dir, "freight_charges", ["load_id", "auction_flag"]),
                      read_table(spark, tables_dir, "tender_events",
                                 ["load_id", "carrier_id", "weekly_award", "total_cost",
                                  "line_haul"]))
    return overwrite_table(hub, table_dir(spark, "on_time_hub"), schema=HUB_SCHEMA)


def shipment_endpoints_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shipment_endpoints(_events(spark, tables_dir), read_table(spark, tables_dir, "tender_events"),
                              read_table(spark, tables_dir, "locations"))


def on_time_by_carrier_week_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return on_time_by_carrier_week(_events(spark, tables_dir))


#: Name prefixes of retail customers with their group; None stands for the customer's account.
CUSTOMER_PREFIXES = (("Copperleaf", None), ("Amberfield", "AMBERFIELD"), ("Brightwell", "BRIGHTWELL"), ("Dunmore", "DUNMORE"))


def customer_group_on_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    rules = spark.createDataFrame([(i, *r) for i, r in enumerate(CUSTOMER_PREFIXES)],
                                  "priority int, prefix string, customer_group string")
    return customer_group_on_time(_events(spark, tables_dir), read_table(spark, tables_dir, "tender_events"), rules)
