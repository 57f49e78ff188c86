"""Master-data dimensions: customers, plants, vendors and sales organisations.

Dimensions are wide, mostly pass-through projections of master extracts
with a few cleaned columns and left joins to small lookups.  Outputs bind
to their declared schemas by column name.

Scale notes.  The customer dimension explodes e-mail lists in place (a
narrow operation, no shuffle).  Lookups join on their keys with plain left
joins: company and valuation-area tables are small, and AQE broadcasts
them when their run-time size proves small; nothing here is broadcast on
an unchecked assumption.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightline.functions.columns import blank_if_zeros
from freightline.functions.dates import reformat_date
from freightline.sources.buckets import BucketedTable
from freightline.sources.sinks import overwrite_table, table_dir
from freightline.sources.tables import conform_to_schema, read_table

CUSTOMER_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in (
        "customer_id", "address_id", "name", "country", "group_key", "create_date_text",
        "location_no1", "location_no2", "location_no3", "hier_region", "hier_district",
        "hier_group")]
    + [T.StructField("employee_count", T.IntegerType()),
       T.StructField("annual_sales", T.DecimalType(15, 2)),
       T.StructField("email", T.StringType())])


def customer_dimension(customers: DataFrame) -> DataFrame:
    """One row per customer record and e-mail address.

    An empty or NULL list gives one row with a NULL e-mail.  The creation
    date is rewritten as dd.MM.yyyy (NULL when invalid), all-zero location
    numbers become '', and the 11-character hierarchy code is split into
    region (characters 3-4), district (5-8) and group (9-10).
    """
    exploded = customers.select("*", F.explode_outer("emails").alias("email"))
    code = F.col("hierarchy_code")
    out = exploded.select(
        "customer_id", "address_id", "name", "country", "group_key",
        reformat_date("create_date").alias("create_date_text"),
        *[blank_if_zeros(f"location_no{i}").alias(f"location_no{i}") for i in (1, 2, 3)],
        F.substring(code, 3, 2).alias("hier_region"),
        F.substring(code, 5, 4).alias("hier_district"),
        F.substring(code, 9, 2).alias("hier_group"),
        "employee_count", "annual_sales", "email")
    return conform_to_schema(out, CUSTOMER_SCHEMA)


def apply_customer_batch(spark: SparkSession, root: str, batch: DataFrame,
                         version: int) -> DataFrame:
    """Merge a customer extract into the dimension under ``root``, bucketed by customer.

    Customers in the batch take exactly the batch's rows; others keep theirs.
    Only the buckets that the batch touches are rewritten, and a version that is
    complete is not applied again.
    """
    return BucketedTable(spark, root, CUSTOMER_SCHEMA, ["customer_id"], 16).merge(customer_dimension(batch), version)


SALES_ORG_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in (
    "sales_org", "company_code", "sales_org_name", "company_country", "currency",
    "stats_currency", "fiscal_variant")])


def sales_org_dimension(orgs: DataFrame, companies: DataFrame) -> DataFrame:
    """Sales organisations with their company's country, currency and statistics currency."""
    c = companies.select("company_code", F.col("country").alias("company_country"),
                         "currency", "stats_currency", "fiscal_variant")
    out = orgs.select("sales_org", "company_code", F.col("name").alias("sales_org_name")) \
              .join(c, "company_code", "left")
    return conform_to_schema(out, SALES_ORG_SCHEMA)


REMINDER_COLUMNS = ("first_reminder_days", "second_reminder_days", "third_reminder_days")


def plant_dimension(plants: DataFrame, valuation_areas: DataFrame) -> DataFrame:
    """Plants with the company code of their client and site.

    All-zero tolerance and reminder day counts become '' and NULL; the
    reminder counts are read as decimal(3,0).  Other plant columns pass
    through unchanged.
    """
    areas = valuation_areas.select(F.col("client").alias("_client"),
                                   F.col("site").alias("_site"), "company_code")
    j = plants.join(areas, (plants["client"] == areas["_client"])
                    & (plants["site"] == areas["_site"]), "left").drop("_client", "_site")
    cleaned = {"tolerance_days": blank_if_zeros("tolerance_days")}
    for c in REMINDER_COLUMNS:
        cleaned[c] = F.nullif(blank_if_zeros(c), F.lit("")).try_cast("decimal(3,0)")
    return j.withColumns(cleaned)


def vendor_dimension(vendors: DataFrame, vendor_companies: DataFrame) -> DataFrame:
    """One row per vendor and distinct minority code (one row with NULL when none)."""
    codes_ = vendor_companies.select("vendor_id", "minority_code").distinct()
    return vendors.join(codes_, "vendor_id", "left")


# --------------------------------------------------------------------------
# Jobs


def customer_dimension_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    dim = customer_dimension(read_table(spark, tables_dir, "customer_master"))
    return overwrite_table(dim, table_dir(spark, "customer_dimension"), schema=CUSTOMER_SCHEMA)
