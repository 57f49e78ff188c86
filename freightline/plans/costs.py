"""Freight cost: typing charge lines and decomposing each load's cost.

Charge lines arrive with numbers as text.  They are typed once
(:func:`typed_charges`), labelled with a cost group, and then split into
lines that belong to a load and lines that do not (NULL, '' or 'MISSING'
load ids).  Unassigned lines all share a handful of labels and would form
one huge hot key, so they never enter the per-load shuffle; they are
costed per voucher instead (:func:`unassigned_costs`).

Scale notes.  Every per-load result is an aggregate keyed by load_id (and
subsector).  :func:`assigned_lines` hash-partitions the assigned lines on
load_id once; the per-(load, subsector) aggregate and the per-load window
that turns steps into shares both run inside that partitioning, so the
decomposition costs one shuffle of the charge lines.  A single load holds
few lines, so no task receives a skewed share.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightline.functions import codes
from freightline.functions.columns import (
    flag, is_blank, lenient_decimal, recode, remove_tokens, safe_ratio, strip_leading_zero,
)
from freightline.functions.dates import fiscal_year, on_or_before
from freightline.sources.sinks import overwrite_table, table_dir
from freightline.sources.tables import read_table

NUMBER_COLUMNS = ("cost_usd", "cost_local", "accrual", "su", "steps", "distance",
                  "contract_rate")
D6 = "decimal(38,6)"


def cost_group(code: str = "charge_code", groups: dict[str, str] | None = None) -> Column:
    """Group of a charge code through a literal map; unlisted codes (and NULL) are ACC."""
    return recode(code, groups or codes.cost_group_map(), default=codes.ACCESSORIAL_GROUP)


def typed_charges(charges: DataFrame) -> DataFrame:
    """Numbers read as decimal(30,8) (bad text gives NULL) and the cost group added."""
    return charges.withColumns({c: lenient_decimal(c) for c in NUMBER_COLUMNS}) \
                  .withColumn("cost_group", cost_group())


def has_load(load_id: str = "load_id") -> Column:
    return flag(~is_blank(load_id, codes.UNASSIGNED_LOAD_IDS))


def assigned_lines(charges: DataFrame) -> DataFrame:
    """Typed lines that belong to a load, hash-partitioned on load_id."""
    return typed_charges(charges).filter(has_load()).repartition("load_id")


def split_charge_lines(charges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed lines whose USD cost reads as a number, lines that do not)."""
    typed = typed_charges(charges)
    ok = F.col("cost_usd").isNotNull()
    clean = typed.filter(ok).select(
        "voucher_id",
        F.when(is_blank("load_id"), F.lit("Null")).otherwise(F.col("load_id")).alias("load_id"),
        "delivery_id", "product_group",
        F.coalesce("subsector", F.lit("Null")).alias("subsector"),
        "charge_code", "cost_group", "ship_date", "cost_usd", "cost_local",
        F.coalesce("accrual", F.lit(0).cast("decimal(30,8)")).alias("accrual"),
        "su", "steps", "distance", "contract_rate")
    return clean, charges.filter(~F.coalesce(lenient_decimal("cost_usd").isNotNull(), F.lit(False)))


def charge_cost_groups(charges: DataFrame) -> DataFrame:
    t = typed_charges(charges)
    return t.groupBy("cost_group", "subsector").agg(
        F.sum("cost_usd").cast("decimal(38,8)").alias("cost_usd"),
        F.count(F.lit(1)).alias("lines"))


def line_fx() -> Column:
    """Implied exchange rate of a line: local over USD cost; 0 or NULL USD gives NULL."""
    return F.try_divide(F.col("cost_local"), F.col("cost_usd"))


def implied_fx(charges: DataFrame) -> DataFrame:
    a = assigned_lines(charges)
    return a.groupBy("load_id", "subsector").agg(
        F.max(line_fx()).cast("double").alias("fx"), F.max("currency").alias("currency"))


def load_volume(charges: DataFrame) -> DataFrame:
    """SU per load and subsector: MAX per delivery and product group, then SUM.

    Both aggregations are keyed by load_id first, so they share the
    partitioning of :func:`assigned_lines`.
    """
    a = assigned_lines(charges)
    per = a.groupBy("load_id", "subsector", "delivery_id", "product_group") \
           .agg(F.max("su").alias("_su"))
    return per.groupBy("load_id", "subsector").agg(
        F.sum("_su").cast("decimal(38,8)").alias("su"))


def _load_subsector_facts(charges: DataFrame) -> DataFrame:
    """One aggregate per load and subsector feeding shares, rules and costs."""
    return _load_subsector_facts_from(assigned_lines(charges))


def allocation_share(charges: DataFrame) -> DataFrame:
    f = _load_subsector_facts(charges)
    return f.select("load_id", "subsector",
                    F.col("subsector_steps").cast("decimal(38,8)").alias("subsector_steps"),
                    F.col("load_steps").cast("decimal(38,8)").alias("load_steps"),
                    "share", F.col("distance").cast("decimal(30,8)").alias("distance"))


def linehaul_rule(service: str = "service", freight_type: str = "freight_type",
                  country: str = "country_to", rate: str = "contract_rate") -> Column:
    """Rule deciding how base cost becomes line haul; first match wins.

    1 for direct-store customer loads, flat-priced or missing services and
    Mexican destinations; otherwise by contract rate: NULL 0, zero 1,
    positive 2, negative 3.  Comparisons are exact.
    """
    s, r = F.col(service), F.col(rate)
    return (F.when(flag((F.col(freight_type) == "Customer") & (s == "DSD")), 1)
             .when(s.isNull() | flag(s.isin(*codes.FLAT_SERVICES)), 1)
             .when(flag(F.col(country) == "MX"), 1)
             .when(r.isNull(), 0)
             .when(r == 0, 1)
             .when(r > 0, 2)
             .otherwise(3)).cast("int")


def linehaul_rules(charges: DataFrame) -> DataFrame:
    f = _load_subsector_facts(charges)
    return f.select("load_id", "subsector", "service", "freight_type", "country_to",
                    F.col("contract_rate").cast("decimal(30,8)").alias("contract_rate"),
                    linehaul_rule().alias("rule"))


def decompose(facts: DataFrame) -> DataFrame:
    """Split base cost by rule.

    Rule 1: all base is line haul; rule 0: all base is unsourced; rule 2:
    line haul is (rate / fx) * distance * share and the rest of the base is
    carrier mix, or auction when the FA_A charges are non-zero (a NULL
    factor makes all three 0).  Whatever is not allocated -- rule 3, DIST
    and SPOT charges, NULL factors -- is reported as ``unallocated`` so that
    total + unallocated equals the charges.  Results at scale 6.
    """
    rule = linehaul_rule()
    zero = F.lit(0).cast(D6)
    rule2_lh = F.try_divide(_d8("contract_rate"), _d8("fx")) * _d8("distance") * _d8("share")
    base = F.col("base").cast(D6)
    out = facts.withColumn("rule", rule)
    r = F.col("rule")
    out = out.withColumn("line_haul", F.when(r == 1, base)
                         .when(r == 2, F.coalesce(rule2_lh.cast(D6), zero)).otherwise(zero))
    lh_ok = rule2_lh.isNotNull()
    rest = base - F.col("line_haul")
    fa_zero = F.col("fa_a") == 0
    out = out.withColumns({
        "unsourced": F.when(r == 0, base).otherwise(zero),
        "carrier_mix": F.when((r == 2) & lh_ok & fa_zero, rest).otherwise(zero).cast(D6),
        "auction": F.when((r == 2) & lh_ok & ~fa_zero, rest).otherwise(zero).cast(D6),
        "fuel": F.col("fuel").cast(D6),
        "accessorial": F.col("accessorial").cast(D6),
    })
    total = (F.col("line_haul") + F.col("unsourced") + F.col("carrier_mix") + F.col("auction")
             + F.col("fuel") + F.col("accessorial"))
    out = out.withColumn("total", total.cast(D6))
    return out.withColumn("unallocated", (F.col("charged") - F.col("total")).cast(D6))


def _d8(c: str) -> Column:
    return F.col(c).cast("decimal(30,8)")


DECOMPOSITION_COLUMNS = ("load_id", "subsector", "rule", "line_haul", "unsourced", "carrier_mix",
                         "auction", "fuel", "accessorial", "total", "unallocated")


def cost_decomposition(charges: DataFrame) -> DataFrame:
    return decompose(_load_subsector_facts(charges)).select(*DECOMPOSITION_COLUMNS)


def cost_reconciliation(charges: DataFrame) -> DataFrame:
    """Per load: charged USD, decomposed total + unallocated, and their difference.

    The charges are summed from the lines themselves, not taken from the
    decomposition, so a line that it loses or doubles shows as a difference.
    A load on one side only counts as zero on the other.
    """
    usd = F.coalesce(F.col("cost_usd"), F.lit(0).cast("decimal(30,8)"))
    charged = assigned_lines(charges).groupBy("load_id").agg(F.sum(usd).alias("charged"))
    return compare_cost(charged, cost_decomposition(charges))


def compare_cost(charged: DataFrame, decomposition: DataFrame) -> DataFrame:
    """(load_id, charged) against the decomposition's totals of the same loads."""
    allocated = decomposition.groupBy("load_id").agg(
        F.sum(F.col("total") + F.col("unallocated")).alias("allocated"), F.count(F.lit(1)).alias("_rows"))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0))
    return charged.join(allocated, "load_id", "full").select(
        "load_id", zero("charged").cast("decimal(38,8)").alias("charged"),
        zero("allocated").cast(D6).alias("allocated"),
        (zero("charged") - zero("allocated")).cast("decimal(38,8)").alias("difference"), zero("_rows").alias("_rows"))


def check_reconciliation(recon: DataFrame, tolerance: float = 1e-6) -> None:
    """Raise when a load's difference exceeds ``tolerance`` per subsector row."""
    bad = recon.filter(F.abs(F.col("difference")) > F.col("_rows") * F.lit(tolerance)) \
               .select("load_id").limit(5).collect()
    if bad:
        raise ValueError("cost does not reconcile for loads "
                         + ", ".join(r["load_id"] for r in bad))


def fiscal_cost_summary(charges: DataFrame) -> DataFrame:
    d = decompose(_load_subsector_facts(charges)) \
        .withColumn("fiscal_year", fiscal_year("first_ship_date"))
    sums = [F.sum(c).cast(D6).alias(c) for c in
            ("line_haul", "unsourced", "carrier_mix", "auction", "fuel", "accessorial", "total",
             "unallocated")]
    return d.groupBy("fiscal_year", "subsector").agg(F.count(F.lit(1)).alias("loads"), *sums)


def cost_per_mile_by_lane(charges: DataFrame) -> DataFrame:
    a = assigned_lines(charges)
    per_load = a.groupBy("load_id").agg(
        F.min("origin_zone").alias("origin_zone"), F.min("dest_zone").alias("dest_zone"),
        F.min(F.year("ship_date")).alias("year"),
        F.sum(F.when(F.col("cost_group") == "DST", F.col("cost_usd"))).alias("cost"),
        F.max("distance").alias("miles"))
    ok = per_load.filter(F.col("cost").isNotNull() & (F.col("miles") > 0))
    return ok.groupBy("origin_zone", "dest_zone", "year").agg(
        F.count(F.lit(1)).alias("loads"),
        F.sum("cost").cast("decimal(38,8)").alias("cost"),
        F.sum("miles").cast("decimal(38,8)").alias("miles")) \
        .withColumn("cost_per_mile", safe_ratio("cost", "miles"))


# --------------------------------------------------------------------------
# Accessorials


def accessorial_report(charges: DataFrame, as_of: str = "2020-03-01", settle_days: int = 14,
                       excluded=codes.NON_ACCESSORIAL_CODES) -> DataFrame:
    """Settled accessorial lines: at least ``settle_days`` old, code not a base or fuel code.

    Identical lines merge.  Cost is read as decimal(30,4); the subsector
    loses its suffixes; the fiscal year runs July to June.
    """
    code = F.col("charge_code")
    keep = on_or_before("ship_date", as_of, settle_days) & code.isNotNull() & ~code.isin(*excluded)
    lines = charges.filter(keep).select(
        "load_id", "charge_code", "accessorial_reason", "freight_type", "ship_date",
        "created_date", "origin_zone", "dest_zone", "carrier_name", "subsector",
        remove_tokens("subsector", codes.SUBSECTOR_SUFFIXES).alias("subsector_clean"),
        lenient_decimal("cost_usd", 30, 4).alias("cost"),
        fiscal_year("ship_date").alias("fiscal_year"))
    return lines.distinct()


def accessorial_spend(report: DataFrame) -> DataFrame:
    per = report.groupBy("fiscal_year", "charge_code").agg(
        F.sum("cost").cast("decimal(38,4)").alias("cost"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("load_id").alias("loads"))
    year_total = F.sum("cost").over(Window.partitionBy("fiscal_year"))
    return per.withColumn("share", safe_ratio(F.col("cost"), year_total))


# --------------------------------------------------------------------------
# Unassigned charges and the full cost fact


def unassigned_costs(charges: DataFrame) -> DataFrame:
    """Cost of lines without a load, per voucher and subsector.

    Base is DST + EXM + DLTL.  Rule 1 makes it line haul and rule 0
    unsourced; other rules leave it unallocated.  Lines labelled 'MISSING'
    are excluded here as well as from the per-load costs.
    """
    t = typed_charges(charges).filter(is_blank("load_id"))
    grp = F.col("cost_group")
    usd = F.coalesce(F.col("cost_usd"), F.lit(0).cast("decimal(30,8)"))
    g = t.groupBy("voucher_id", "subsector").agg(
        F.max("service").alias("service"), F.max("freight_type").alias("freight_type"),
        F.max("country_to").alias("country_to"), F.max("contract_rate").alias("contract_rate"),
        F.max("origin_zone").alias("origin_zone"), F.max("dest_zone").alias("dest_zone"),
        F.max("carrier_name").alias("carrier_name"), F.min("ship_date").alias("ship_date"),
        F.sum(F.when(grp.isin("DST", "EXM", "DLTL"), usd).otherwise(0)).alias("base"),
        F.sum(F.when(grp == "FUEL", usd).otherwise(0)).alias("fuel"),
        F.sum(F.when(grp == codes.ACCESSORIAL_GROUP, usd).otherwise(0)).alias("accessorial"),
        F.sum(usd).alias("charged"))
    rule = linehaul_rule()
    zero = F.lit(0).cast(D6)
    g = g.withColumn("rule", rule)
    g = g.withColumns({
        "line_haul": F.when(F.col("rule") == 1, F.col("base")).otherwise(zero).cast(D6),
        "unsourced": F.when(F.col("rule") == 0, F.col("base")).otherwise(zero).cast(D6),
        "fuel": F.col("fuel").cast(D6), "accessorial": F.col("accessorial").cast(D6)})
    g = g.withColumn("total", (F.col("line_haul") + F.col("unsourced") + F.col("fuel")
                               + F.col("accessorial")).cast(D6))
    g = g.withColumn("unallocated", (F.col("charged") - F.col("total")).cast(D6))
    return g.select("voucher_id", "subsector", "origin_zone", "dest_zone", "carrier_name",
                    "ship_date", "rule", "line_haul", "unsourced", "fuel", "accessorial",
                    "total", "unallocated")


def subsector_cost(charges: DataFrame, tenders: DataFrame, locations: DataFrame,
                   zone_rates: DataFrame, dest_cutover: dt.date = dt.date(2017, 7, 1),
                   rate_cutover: dt.date = dt.date(2016, 11, 1)) -> DataFrame:
    """The freight cost fact: one row per load and subsector plus one per voucher
    and subsector of unassigned lines.

    Backfills, in order: a NULL destination zone before ``dest_cutover`` takes
    the zone of a location with the destination postal code, else the postal
    code; a NULL contract rate before ``rate_cutover`` takes the historical
    rate of the zone pair so completed (latest valid_to); a blank origin zone takes
    the zone of the origin location.  Ship-to is the tender's destination
    location (charge load ids carry one extra leading zero), else the
    largest stated ship-to with all zeros shown as ''.  Blank destination
    zones read 'Undefined'.
    """
    a = assigned_lines(charges)
    rates = (zone_rates.withColumn("_rn", F.row_number().over(
                 Window.partitionBy("origin_zone", "dest_zone").orderBy(F.col("valid_to").desc())))
             .filter("_rn = 1").select(F.col("origin_zone").alias("_oz"),
                                       F.col("dest_zone").alias("_dz"),
                                       F.col("rate").alias("_hist_rate")))
    postal_zone = (locations.filter(F.col("zone").isNotNull())
                   .groupBy(F.col("postal").alias("_postal")).agg(F.min("zone").alias("_postal_zone")))
    before = lambda day: flag(F.col("ship_date") < F.lit(day)) | F.col("ship_date").isNull()
    a = a.join(postal_zone, a["dest_postal"] == postal_zone["_postal"], "left")
    a = a.withColumn("_dest", F.when(F.col("dest_zone").isNull() & before(dest_cutover),
                                     F.coalesce("_postal_zone", "dest_postal")).otherwise(F.col("dest_zone")))
    a = a.join(F.broadcast(rates), a["origin_zone"].eqNullSafe(rates["_oz"])
               & a["_dest"].eqNullSafe(rates["_dz"]), "left")
    a = a.withColumn("contract_rate", F.when(F.col("contract_rate").isNull() & before(rate_cutover),
                                             F.col("_hist_rate").cast("decimal(30,8)"))
                                       .otherwise(F.col("contract_rate")))
    facts = decompose(_load_subsector_facts_from(
        a, F.max("origin_zone").alias("origin_zone"), F.max("origin_location").alias("origin_location"),
        F.coalesce(F.max("dest_zone"), F.max("_dest")).alias("dest_zone"),
        F.max("carrier_name").alias("carrier_name"), F.max("currency").alias("currency"),
        F.max(F.when(F.col("ship_to").rlike("^[0-9]+$"), F.col("ship_to").cast("decimal(38,0)")))
         .alias("_num_ship_to"),
        F.max(F.when(F.col("auction_flag") == "YES", 1).otherwise(0)).alias("auction_load")))
    loc_zone = locations.select(F.col("location_id").alias("_loc"), F.col("zone").alias("_loc_zone"))
    tender_dest = (tenders.select(F.concat(F.lit("0"), F.col("load_id")).alias("load_id"),
                                  "dest_location")
                   .groupBy("load_id").agg(F.max("dest_location").alias("_tender_dest")))
    out = facts.join(tender_dest, "load_id", "left")
    out = out.join(loc_zone, out["origin_location"] == loc_zone["_loc"], "left")
    ship_to = F.coalesce(F.col("_tender_dest"), F.when(
        F.col("_num_ship_to") == 0, F.lit("")).otherwise(F.col("_num_ship_to").cast("string")))
    fact = out.select(
        "load_id", F.lit(None).cast("string").alias("voucher_id"), "subsector",
        F.col("first_ship_date").alias("ship_date"),
        fiscal_year("first_ship_date").alias("fiscal_year"),
        F.when(is_blank("origin_zone"), F.col("_loc_zone")).otherwise(F.col("origin_zone"))
         .alias("origin_zone"),
        F.when(is_blank("dest_zone"), "Undefined").otherwise(F.col("dest_zone")).alias("dest_zone"),
        ship_to.alias("ship_to"), "carrier_name", "service", "freight_type", "country_to",
        F.col("contract_rate").cast("decimal(30,8)").alias("contract_rate"),
        F.col("fx").cast("double").alias("fx"), "share", "rule",
        "line_haul", "unsourced", "carrier_mix", "auction", "fuel", "accessorial", "total",
        "unallocated", F.when(F.col("auction_load") == 1, "Y").otherwise("N").alias("auction_load"))
    un = unassigned_costs(charges)
    voucher_rows = un.select(
        F.lit(None).cast("string").alias("load_id"), "voucher_id", "subsector", "ship_date",
        fiscal_year("ship_date").alias("fiscal_year"), "origin_zone",
        F.when(is_blank("dest_zone"), "Undefined").otherwise(F.col("dest_zone")).alias("dest_zone"),
        F.lit(None).cast("string").alias("ship_to"), "carrier_name",
        F.lit(None).cast("string").alias("service"), F.lit(None).cast("string").alias("freight_type"),
        F.lit(None).cast("string").alias("country_to"),
        F.lit(None).cast("decimal(30,8)").alias("contract_rate"), F.lit(None).cast("double").alias("fx"),
        F.lit(None).cast("decimal(38,6)").alias("share"), "rule", "line_haul", "unsourced",
        F.lit(0).cast(D6).alias("carrier_mix"), F.lit(0).cast(D6).alias("auction"), "fuel",
        "accessorial", "total", "unallocated", F.lit("N").alias("auction_load"))
    return fact.unionByName(voucher_rows)


def _load_subsector_facts_from(lines: DataFrame, *more: Column) -> DataFrame:
    """:func:`_load_subsector_facts` over already typed, assigned lines, with further aggregates."""
    grp = F.col("cost_group")
    usd = F.coalesce(F.col("cost_usd"), F.lit(0).cast("decimal(30,8)"))
    facts = lines.groupBy("load_id", "subsector").agg(
        F.sum("steps").alias("subsector_steps"), F.min("distance").alias("distance"),
        F.max("service").alias("service"), F.max("freight_type").alias("freight_type"),
        F.max("country_to").alias("country_to"), F.max("contract_rate").alias("contract_rate"),
        F.max(line_fx()).alias("fx"), F.min("ship_date").alias("first_ship_date"),
        F.sum(F.when(grp.isin(*codes.BASE_GROUPS), usd).otherwise(0)).alias("base"),
        F.sum(F.when(grp == "FA_A", usd).otherwise(0)).alias("fa_a"),
        F.sum(F.when(grp == "FUEL", usd).otherwise(0)).alias("fuel"),
        F.sum(F.when(grp == codes.ACCESSORIAL_GROUP, usd).otherwise(0)).alias("accessorial"),
        F.sum(usd).alias("charged"), F.count(F.lit(1)).alias("lines"), *more)
    w = Window.partitionBy("load_id")
    return (facts.withColumn("load_steps", F.sum("subsector_steps").over(w))
                 .withColumn("share", F.try_divide(F.col("subsector_steps"), F.col("load_steps"))
                             .cast("decimal(38,6)")))


def charge_anomaly_scores(charges: DataFrame, threshold: float = 3.5,
                          accuracy: int = 10000) -> DataFrame:
    """Robust z-score of each line's USD cost within lines of the same code,
    service and destination country.

    score = |cost - median| / (1.4826 * MAD), where median and MAD (the
    median absolute deviation) come from ``percentile_approx`` sketches that
    merge partial results across tasks, so even a group holding a third of
    all lines is never gathered in one place.  Lines are flagged above
    ``threshold``.  A group whose MAD is 0 scores its deviating lines as
    infinitely unusual only when they differ from the median.
    """
    keys = ["charge_code", "service", "country_to"]
    t = typed_charges(charges).filter(F.col("cost_usd").isNotNull()) \
        .withColumn("_x", F.col("cost_usd").cast("double"))
    med = t.groupBy(*keys).agg(F.percentile_approx("_x", 0.5, accuracy).alias("median"))
    cond = [t[k].eqNullSafe(med[k]) for k in keys]
    t2 = t.join(med, cond, "left").select(t["*"], med["median"])
    t2 = t2.withColumn("_dev", F.abs(F.col("_x") - F.col("median")))
    mad = t2.groupBy(*keys).agg(F.percentile_approx("_dev", 0.5, accuracy).alias("mad"))
    cond = [t2[k].eqNullSafe(mad[k]) for k in keys]
    out = t2.join(mad, cond, "left").select(t2["*"], mad["mad"])
    score = F.when(F.col("mad") > 0, F.col("_dev") / (F.lit(1.4826) * F.col("mad"))) \
             .when(F.col("_dev") > 0, F.lit(float("inf"))).otherwise(F.lit(0.0))
    return out.select("voucher_id", "load_id", "delivery_id", *keys, "cost_usd", "median",
                      "mad", score.alias("score"), (score > threshold).alias("flagged"))


def auction_loads(charges: DataFrame) -> DataFrame:
    """Loads sold through freight auction, keyed as shipment data keys loads."""
    return (charges.filter((F.col("auction_flag") == "YES") & F.col("load_id").isNotNull())
                   .select(strip_leading_zero("load_id").alias("load_id")).distinct()
                   .withColumn("auction", F.lit("Y")))


# --------------------------------------------------------------------------
# Jobs


def _charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "freight_charges")


def charge_ingest_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean, quarantine = split_charge_lines(_charges(spark, tables_dir))
    overwrite_table(quarantine, table_dir(spark, "freight_charges_quarantine"))
    return overwrite_table(clean, table_dir(spark, "freight_charges_typed"))


def charge_cost_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charge_cost_groups(_charges(spark, tables_dir))


def implied_fx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return implied_fx(_charges(spark, tables_dir))


def load_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_volume(_charges(spark, tables_dir))


def allocation_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return allocation_share(_charges(spark, tables_dir))


def linehaul_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return linehaul_rules(_charges(spark, tables_dir))


def cost_decomposition_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cost_decomposition(_charges(spark, tables_dir))


def cost_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    recon = overwrite_table(cost_reconciliation(_charges(spark, tables_dir)),
                            table_dir(spark, "cost_reconciliation"))
    check_reconciliation(recon)
    return recon.drop("_rows")


def fiscal_cost_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fiscal_cost_summary(_charges(spark, tables_dir))


def cost_per_mile_by_lane_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cost_per_mile_by_lane(_charges(spark, tables_dir))


def accessorial_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overwrite_table(accessorial_report(_charges(spark, tables_dir)),
                           table_dir(spark, "accessorial_report"))


def accessorial_spend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accessorial_spend(accessorial_report(_charges(spark, tables_dir)))


def unassigned_costs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unassigned_costs(_charges(spark, tables_dir))


def subsector_cost_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact = subsector_cost(_charges(spark, tables_dir),
                          read_table(spark, tables_dir, "tender_events", ["load_id", "dest_location"]),
                          read_table(spark, tables_dir, "locations"),
                          read_table(spark, tables_dir, "zone_rates"))
    return overwrite_table(fact, table_dir(spark, "subsector_cost"))


def charge_anomaly_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charge_anomaly_scores(_charges(spark, tables_dir))


def auction_loads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return auction_loads(_charges(spark, tables_dir))
