"""Product master data: attribute pivots, pack ratios, flags and unit factors.

Material attributes arrive as entity-attribute-value rows and packaging
units as one row per material and unit.  Every output here is keyed by
material, so each is one aggregation by material_id: the attribute pivots
are conditional collect-and-join aggregates (no join per attribute), and
the pack ratios read all units of a material in one conditional aggregate
instead of one self-join per unit pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightline.functions.columns import flag
from freightline.operators.relational import concat_pivot, latest_per_key
from freightline.sources.sinks import overwrite_table, table_dir
from freightline.sources.tables import read_table

# Named attributes of the product dimension, in output order, with the
# column each becomes.  SIZE_ID keeps its raw value id.
NAMED_ATTRIBUTES = (
    ("BRAND", "brand"), ("SUBBRAND", "subbrand"), ("FORM", "form"), ("SCENT", "scent"),
    ("COLOR", "color"), ("PACK_TYPE", "pack_type"), ("CLAIM", "claim"),
    ("SEGMENT", "segment"), ("CONCEPT", "concept"), ("SIZE_ID", "size_id"),
)
RAW_ID_ATTRIBUTES = ("SIZE_ID",)
# Attributes whose value ids are decoded, in output order; each column has its attribute's name in lower case.
DECODED_ATTRIBUTES = (
    "SECTOR", "SUB_SECTOR", "CATEGORY", "SEGMENT", "BRAND", "FORM_GLOBL", "FORM_DET", "SUB_BRAND", "FL_SC_DET",
    "UNIT_SZ_AS", "CB1", "PRIM_PK_TP", "TDC_VAL", "CB2", "CB3", "CB4", "CB5", "CB6", "CB7", "CSU_IND", "CUST_PURP",
    "CUST_TYPE", "EVDAY_AVAI", "PTO_PROD", "GP1", "GP2", "GP3", "GP4", "GP5", "COUNT", "ART_BRAND", "REF_NREF",
    "COLLECTION", "PROD_SIZE", "GENDER", "SHADE_CODE", "CONS_PK_SZ", "OUTLET", "LABEL", "CLR_SHD_NM", "COS_COL",
    "FRQ_OF_USE", "USAGE")
# Its value ids are sizes already.
PLAIN_ATTRIBUTES = ("UNIT_SZ_AS",)
PACKAGING_UNITS = ("GU", "IT", "SW", "CS", "SU", "PAL", "EA")
LAUNCH_ATTRIBUTES = (("SHIPSTART_US", "ship_start_us"), ("SHIPSTART_CA", "ship_start_ca"))
CODED_ATTRIBUTES = tuple((f"Z{n:02d}", f"z{n:02d}") for n in range(1, 29))
# (inner unit, outer unit, output column) of the packaging chain.
PACK_PAIRS = (("GU", "IT", "gu_in_it"), ("IT", "SW", "it_in_sw"), ("SW", "CS", "sw_in_cs"),
              ("IT", "CS", "it_in_cs"))
FINISHED = "FERT"
# Label of the classification characteristic that holds a pack's languages.
PACK_LANGUAGE = "LANGUAGE ON PACK"


def product_attribute_pivot(values: DataFrame, attributes=NAMED_ATTRIBUTES,
                            raw_id=RAW_ID_ATTRIBUTES) -> DataFrame:
    v = values.withColumn("_v", F.when(F.col("attribute").isin(*raw_id), F.col("value_id"))
                                 .otherwise(F.col("value")))
    return concat_pivot(v, "material_id", "attribute", "_v", attributes)


def decoded_attributes(values: DataFrame, labels: DataFrame, attributes=DECODED_ATTRIBUTES,
                       plain=PLAIN_ATTRIBUTES) -> DataFrame:
    """One row per material with the descriptions of its attributes' value ids.

    A value id with several labels gives all their texts, one without a label none.
    A material with any wanted attribute has a row, even if no id can be decoded.
    """
    wanted = F.col("attribute").isin(*attributes)
    meaning = labels.filter(wanted & ~F.col("attribute").isin(*plain)).select("attribute", "value_id", "description")
    texts = values.filter(wanted).join(meaning, ["attribute", "value_id"], "left").withColumn(
        "text", F.when(F.col("attribute").isin(*plain), F.col("value_id")).otherwise(F.col("description")))
    return concat_pivot(texts, "material_id", "attribute", "text", [(a, a.lower()) for a in attributes])


def product_barcodes(units: DataFrame, units_wanted=PACKAGING_UNITS) -> DataFrame:
    return concat_pivot(units, "material_id", "unit", "barcode",
                        [(u, f"barcode_{u.lower()}") for u in units_wanted])


def product_launch_dates(values: DataFrame) -> DataFrame:
    return concat_pivot(values, "material_id", "attribute", "value", LAUNCH_ATTRIBUTES)


def product_coded_attributes(values: DataFrame) -> DataFrame:
    return concat_pivot(values, "material_id", "attribute", "value", CODED_ATTRIBUTES)


def product_pack_ratios(units: DataFrame) -> DataFrame:
    """Inner units per outer unit along the packaging chain, and the SU factor.

    Per material and unit the latest row counts (ties: larger numerator,
    then denominator).  A ratio is (outer num * inner den) / (outer den *
    inner num) truncated toward zero, or 0 when a unit is missing or the
    divisor is not positive.  su_factor is SU den / num truncated to 4
    decimals, or 0.
    """
    latest = latest_per_key(units, ["material_id", "unit"],
                            [F.col("modified_ts").desc(), F.col("numerator").desc(),
                             F.col("denominator").desc()])
    needed = sorted({u for pair in PACK_PAIRS for u in pair[:2]} | {"SU"})
    aggs = []
    for u in needed:
        aggs.append(F.max(F.when(F.col("unit") == u, F.col("numerator"))).alias(f"_{u}_num"))
        aggs.append(F.max(F.when(F.col("unit") == u, F.col("denominator"))).alias(f"_{u}_den"))
    per = latest.groupBy("material_id").agg(*aggs)
    cols = []
    for inner, outer, name in PACK_PAIRS:
        dividend = (F.col(f"_{outer}_num") * F.col(f"_{inner}_den")).cast("long")
        divisor = (F.col(f"_{outer}_den") * F.col(f"_{inner}_num")).cast("long")
        cols.append(_trunc_ratio(dividend, divisor).alias(name))
    num, den = F.col("_SU_num").cast("long"), F.col("_SU_den").cast("long")
    su = F.when(flag(num > 0), _int_div(den * 10000, num).cast("decimal(20,0)") / F.lit(10000)) \
          .otherwise(0).cast("decimal(10,4)")
    return per.select("material_id", *cols, su.alias("su_factor"))


def _int_div(a: Column, b: Column) -> Column:
    """Integer division truncated toward zero."""
    q = F.floor(F.abs(a) / F.abs(b))
    return (F.signum(a) * F.signum(b) * q).cast("long")


def _trunc_ratio(dividend: Column, divisor: Column) -> Column:
    return F.when(flag(divisor > 0), _int_div(dividend, divisor)).otherwise(0).cast("int")


def latest_material_rows(materials: DataFrame) -> DataFrame:
    """One row per material: the latest modified_ts (ties: smallest change code)."""
    return latest_per_key(materials, ["material_id"],
                          [F.col("modified_ts").desc(), F.col("change_code").asc_nulls_last()])


def product_flags(materials: DataFrame, channel_marker: str = "pg0") -> DataFrame:
    """Customised (Y when purpose and type codes concatenate to non-empty text)
    and channel (P when the lower-cased product group contains the marker)."""
    m = latest_material_rows(materials)
    custom = flag(F.length(F.concat("purpose_code", "type_code")) > 0)
    channel = flag(F.lower("product_group").contains(channel_marker))
    return m.select("material_id", F.when(custom, "Y").otherwise("N").alias("customised"),
                    F.when(channel, "P").otherwise("R").alias("channel"))


def product_lineage(materials: DataFrame) -> DataFrame:
    return (materials.filter(F.col("copied_from").isNotNull() & (F.length("copied_from") > 1))
                     .select("material_id", "copied_from").distinct())


# --------------------------------------------------------------------------
# Unit conversion


def active_finished_products(materials: DataFrame) -> DataFrame:
    """Finished products with a baseline row (any code but NULL, I, U, D) or an I/U row.

    A later delete does not remove them.
    """
    code = F.col("change_code")
    baseline = code.isNotNull() & ~code.isin("I", "U", "D")
    keep = (F.col("material_type") == FINISHED) & flag(baseline | code.isin("I", "U"))
    return materials.filter(keep).select("material_id").distinct()


def unit_factors(units: DataFrame) -> DataFrame:
    """Both conversion directions, exact to 18 places; NULL unless the divisor is positive.

    The dividend is widened to decimal(23,18) so that the quotient keeps 24
    decimal places before rounding to 18; dividing two wide decimals would
    let Spark cut the scale to 6.
    """
    num, den = F.col("numerator"), F.col("denominator")
    wide = "decimal(23,18)"
    return units.select(
        "material_id", "unit",
        F.when(den > 0, (num.cast(wide) / den).cast("decimal(38,18)")).alias("alt_to_base"),
        F.when(num > 0, (den.cast(wide) / num).cast("decimal(38,18)")).alias("base_to_alt"),
        "numerator", "denominator")


def unit_conversion_dimension(materials: DataFrame, units: DataFrame) -> DataFrame:
    active = active_finished_products(materials)
    live = units.filter(F.col("change_code").isNotNull() & (F.col("change_code") != "D"))
    return unit_factors(live.join(active, "material_id", "left_semi"))


def apply_unit_changes(current: DataFrame, materials: DataFrame, units: DataFrame) -> DataFrame:
    """Apply the change feeds to the unit conversion table.

    A product's state is its latest finished-product row with code '', I, U
    or D (a delete wins a tie).  Deleted products lose all rows.  Other
    products with a state take, per unit, the latest unit row, dropped when
    it is a delete; units absent from the feed keep their rows.  The result
    depends only on the table and the feeds, so a rerun changes nothing.
    """
    fert = materials.filter((F.col("material_type") == FINISHED)
                            & F.col("change_code").isin("", "I", "U", "D"))
    state = latest_per_key(fert, ["material_id"],
                           [F.col("modified_ts").desc(), (F.col("change_code") == "D").desc()]) \
        .select("material_id", (F.col("change_code") == "D").alias("_deleted"))
    latest_units = latest_per_key(units, ["material_id", "unit"],
                                  [F.col("modified_ts").desc(), (F.col("change_code") == "D").desc(),
                                   F.col("numerator").desc(), F.col("denominator").desc()])
    live_products = state.filter(~F.col("_deleted")).select("material_id")
    changed = latest_units.join(live_products, "material_id", "left_semi")
    upserts = unit_factors(changed.filter(~flag(F.col("change_code") == "D")))
    deleted_units = changed.select("material_id", "unit")
    deleted_products = state.filter("_deleted").select("material_id")
    kept = (current.join(deleted_products, "material_id", "left_anti")
                   .join(deleted_units, ["material_id", "unit"], "left_anti"))
    return kept.unionByName(upserts)


# --------------------------------------------------------------------------
# Product dimension


def classification_values(labels: DataFrame, characteristics: DataFrame, values: DataFrame,
                          object_classes: DataFrame, class_characteristics: DataFrame,
                          label: str = PACK_LANGUAGE) -> DataFrame:
    """Comma-joined values per object for the characteristics that carry a label.

    A value counts if its object belongs to a class that offers the
    characteristic, once however many such classes there are.  Values come in
    order of their position; NULL ones are left out.  The label is looked up
    first, so only its few characteristics meet the large tables.
    """
    wanted = characteristics.join(labels.filter(F.col("label") == label), "characteristic_name", "left_semi")
    offered = class_characteristics.join(wanted, ["client", "characteristic_id"], "left_semi")
    placed = object_classes.join(offered, ["client", "class_type", "class_id"])
    found = (values.join(wanted, ["client", "characteristic_id"])
                   .join(placed, ["client", "object_id", "class_type", "characteristic_id"], "left_semi"))
    ordered = F.array_sort(F.collect_list(F.struct("position", "value")))
    return found.groupBy("object_id", "characteristic_name").agg(
        F.array_join(F.transform(ordered, lambda x: x["value"]), ",").alias("characteristic_value"))


def planning_units(requests: DataFrame, settings: DataFrame, nodes: DataFrame) -> DataFrame:
    """Parent planning node of each product with a posted request.

    A region's settings name its planning hierarchy, and in that hierarchy
    the product's own node, its id without leading zeros, hangs below the
    planning unit.
    """
    posted = requests.filter(F.col("status") == "POSTED").select("material_id", "region").distinct()
    hierarchies = settings.filter((F.col("screen") == "ATTRIBUTES") & (F.col("field") == "HIERARCHY_STUB")) \
                          .select("region", "hierarchy_id")
    parents = nodes.select("hierarchy_id", F.lpad("child_node", 18, "0").alias("material_id"),
                           F.col("parent_node").alias("planning_unit"))
    return (posted.join(hierarchies, "region").join(parents, ["hierarchy_id", "material_id"])
                  .select("material_id", "region", "hierarchy_id", "planning_unit").distinct())


def _listed(rows: DataFrame, key: str, value: str, alias: str) -> DataFrame:
    """(material_id, alias): the distinct values of each key, sorted and joined by commas."""
    return rows.groupBy(F.col(key).alias("material_id")).agg(
        F.array_join(F.array_sort(F.collect_set(value)), ",").alias(alias))


def product_dimension(materials: DataFrame, units: DataFrame, values: DataFrame,
                      classifications: DataFrame, planning: DataFrame) -> DataFrame:
    """One row per material with all that is known of it.

    Joins decoded and coded attributes, launch dates, barcodes, pack ratios,
    flags, the products it was copied from, the languages on the pack
    (:func:`classification_values`) and its :func:`planning_units`.  The
    short id is the last 8 characters of the 18-digit material id; the
    English description is upper-cased.  Attribute columns are '' where a
    material has other attributes only, and NULL where it has none.  Every
    part is an aggregate keyed by material_id, so the joins are one-to-one.
    """
    base = latest_material_rows(materials).select(
        "material_id", F.right("material_id", F.lit(8)).alias("product_id"), "material_type",
        "product_group", F.upper("description_en").alias("description_en"), "description_fr",
        "purpose_code", "type_code")
    parts = [product_attribute_pivot(values, NAMED_ATTRIBUTES + LAUNCH_ATTRIBUTES + CODED_ATTRIBUTES),
             product_barcodes(units), product_pack_ratios(units), product_flags(materials),
             _listed(product_lineage(materials), "material_id", "copied_from", "copied_from"),
             _listed(classifications, "object_id", "characteristic_value", "pack_languages"),
             _listed(planning, "material_id", "planning_unit", "planning_unit")]
    out = base
    for p in parts:
        out = out.join(p, "material_id", "left")
    return out


# --------------------------------------------------------------------------
# Jobs


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def product_attribute_pivot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_attribute_pivot(_t(spark, tables_dir, "material_values"))


def product_barcodes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_barcodes(_t(spark, tables_dir, "material_units"))


def product_launch_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_launch_dates(_t(spark, tables_dir, "material_values"))


def product_coded_attributes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_coded_attributes(_t(spark, tables_dir, "material_values"))


def product_pack_ratios_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_pack_ratios(_t(spark, tables_dir, "material_units"))


def product_flags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_flags(_t(spark, tables_dir, "materials"))


def product_lineage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_lineage(_t(spark, tables_dir, "materials"))


def unit_conversion_dimension_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    dim = unit_conversion_dimension(_t(spark, tables_dir, "materials"),
                                    _t(spark, tables_dir, "material_units"))
    return overwrite_table(dim, table_dir(spark, "unit_conversion"))


def product_attribute_decode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decoded_attributes(_t(spark, tables_dir, "attribute_values"), _t(spark, tables_dir, "attribute_labels"))
