"""Structured Streaming versions of the running totals.

Each stream keeps its running aggregates in Spark's state store (no
watermark: late rows are never dropped) and emits the changed groups every
micro-batch (update mode).  A ``foreachBatch`` sink merges them into a
result table bucketed by key: micro-batch ``n`` writes version ``n + 1``,
and only the buckets that it touches.  After a failure Spark replays the
unfinished micro-batch with the same number, and a version that is complete
is not written again, so a restart from the checkpoint neither loses nor
double-counts rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightline.functions import codes
from freightline.functions.columns import flag
from freightline.functions.dates import fiscal_year, parse_date, week_monday
from freightline.plans.costs import typed_charges
from freightline.sources.buckets import BucketedTable

#: Buckets of the small result tables, and of the table of all shipments.
RESULT_BUCKETS, SHIPMENT_BUCKETS = 4, 64


def result_table(spark: SparkSession, root: str, keys: Sequence[str], schema: T.StructType) -> BucketedTable:
    """The table that a stream keeps its results in."""
    return BucketedTable(spark, root, schema, keys, RESULT_BUCKETS)


def _held(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """A micro-batch laid out by key and kept, so that steps which read it again don't repeat the stateful ones."""
    return batch.repartition(*keys).persist()


def upsert_sink(table: BucketedTable) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function merging each micro-batch's groups into ``table``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = _held(batch, table.keys)
        table.merge(batch, batch_id + 1)
        batch.unpersist()
    return write


def run_stream(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
               output_mode: str = "update", once: bool = True):
    """Start ``stream`` into ``sink``; with ``once`` process what is available and stop."""
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    if once:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def row_digest(df: DataFrame) -> F.Column:
    """SHA-256 of a row's values, standing in for the whole row as a de-duplication key.

    The state store then holds 32 bytes per distinct row rather than the
    row itself.
    """
    micros = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"  # the default stops at milliseconds
    return F.sha2(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false", "timestampFormat": micros,
                                                    "timestampNTZFormat": micros}), 256)


# --------------------------------------------------------------------------
# Streams


TENDER_ACCEPTANCE_SCHEMA = T.StructType([
    T.StructField("carrier_id", T.StringType()), T.StructField("week_start", T.DateType()),
    T.StructField("offers", T.LongType()), T.StructField("accepts", T.LongType()),
    T.StructField("accept_rate", T.DoubleType())])


def tender_acceptance_stream(events: DataFrame) -> DataFrame:
    """Weekly offers, accepts and acceptance rate per carrier; exact repeats count once."""
    dedup = events.withColumn("_digest", row_digest(events)).dropDuplicates(["_digest"])
    offer = flag(F.col("event_type").isin(*codes.OFFER_TYPES))
    accept = flag(F.col("event_type") == codes.ACCEPT)
    agg = (dedup.filter(F.col("ship_date").isNotNull())
           .groupBy("carrier_id", week_monday("ship_date").alias("week_start"))
           .agg(F.count_if(offer).alias("offers"), F.count_if(accept).alias("accepts")))
    return agg.withColumn("accept_rate", F.try_divide(F.col("accepts").cast("double"),
                                                      F.col("offers").cast("double")))


CHARGE_SETTLEMENT_SCHEMA = T.StructType([
    T.StructField("fiscal_year", T.StringType()), T.StructField("cost_group", T.StringType()),
    T.StructField("cost_usd", T.DecimalType(38, 8)), T.StructField("lines", T.LongType())])


def charge_settlement_stream(charges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(running USD cost per fiscal year and cost group, unreadable lines)."""
    typed = typed_charges(charges)
    ok = typed.filter(F.col("cost_usd").isNotNull())
    bad = charges.filter(F.trim("cost_usd").try_cast("decimal(30,8)").isNull())
    agg = (ok.groupBy(fiscal_year("ship_date").alias("fiscal_year"), "cost_group")
           .agg(F.sum("cost_usd").cast("decimal(38,8)").alias("cost_usd"),
                F.count(F.lit(1)).alias("lines")))
    return agg, bad


SHIPMENT_STATE_SCHEMA = T.StructType([
    T.StructField("shipment_id", T.StringType()), T.StructField("appointment", T.DateType()),
    T.StructField("delivered", T.DateType()), T.StructField("carrier_id", T.StringType())])
ON_TIME_SCHEMA = T.StructType([
    T.StructField("carrier_id", T.StringType()), T.StructField("week_start", T.DateType()),
    T.StructField("shipments", T.LongType()), T.StructField("on_time", T.LongType()),
    T.StructField("on_time_pct", T.DoubleType())])
ON_TIME_KEYS = ["carrier_id", "week_start"]


def shipment_state_stream(events: DataFrame) -> DataFrame:
    """Per shipment: earliest appointment, latest delivery and carrier, as rows arrive."""
    return events.groupBy("shipment_id").agg(
        F.min(parse_date("first_appointment")).alias("appointment"),
        F.max(parse_date("actual_delivery")).alias("delivered"),
        F.min("carrier_id").alias("carrier_id"))


def _on_time_counts(shipments: DataFrame, sign: int) -> DataFrame:
    """What measured shipments add to their carrier-week, or with -1 take from it."""
    return (shipments.filter(F.col("appointment").isNotNull() & F.col("delivered").isNotNull())
            .select("carrier_id", week_monday("appointment").alias("week_start"), F.lit(sign).alias("shipments"),
                    F.when(F.col("delivered") <= F.col("appointment"), sign).otherwise(0).alias("on_time")))


def on_time_sink(spark: SparkSession, root: str) -> Callable[[DataFrame, int], None]:
    """Keeps ``root/shipments``, and with it the totals in ``root/result``.

    A changed shipment leaves the carrier-week it was counted in and joins the
    new one.  So each micro-batch takes the shipments' old state from the totals
    and adds the new one, without reading any other shipment.
    """
    shipments = BucketedTable(spark, f"{root}/shipments", SHIPMENT_STATE_SCHEMA, ["shipment_id"], SHIPMENT_BUCKETS)
    result = result_table(spark, f"{root}/result", ON_TIME_KEYS, ON_TIME_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        changed = _held(batch, ["shipment_id"])
        shipments.merge(changed, version)
        if not result.is_complete(version):
            known = shipments.rows(shipments.touched(changed), version)
            ids = changed.select(F.col("shipment_id").alias("changed_id")).distinct()
            left = known.join(ids, F.col("shipment_id").eqNullSafe(F.col("changed_id")), "left_semi")
            moves = _on_time_counts(left, -1).unionByName(_on_time_counts(changed, 1)).persist()
            touched = result.touched(moves)
            totals = (result.rows(touched, version).select(*moves.columns).unionByName(moves)
                      .groupBy(*ON_TIME_KEYS).agg(F.sum("shipments").alias("shipments"), F.sum("on_time").alias("on_time"))
                      .filter(F.col("shipments") > 0)
                      .withColumn("on_time_pct", F.lit(100.0) * F.col("on_time") / F.col("shipments")))
            result.replace(totals, touched, version)
            moves.unpersist()
        changed.unpersist()
    return write


LOAD_LOG_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("loads", T.LongType()),
    T.StructField("last_load_end", T.TimestampNTZType())])


def load_log_stream(log: DataFrame) -> DataFrame:
    """Loads per table and the latest load end, from (table_name, load_end) records."""
    return log.groupBy("table_name").agg(F.count(F.lit(1)).alias("loads"),
                                         F.max("load_end").alias("last_load_end"))


# --------------------------------------------------------------------------
# Jobs: read an extract as a stream, run it to the end, return the result table


def read_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Read Parquet files as a stream, with the schema of the files already there.

    A folder is watched for new files.  A single file is read through a
    one-element glob (``folder/{name}``), since the file source otherwise
    expects a folder.
    """
    schema = spark.read.parquet(path).schema
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isFile(jpath):
        path = f"{jpath.getParent().toString()}/{{{jpath.getName()}}}"
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def run_tender_acceptance(spark: SparkSession, source: str, root: str) -> DataFrame:
    table = result_table(spark, f"{root}/result", ["carrier_id", "week_start"], TENDER_ACCEPTANCE_SCHEMA)
    run_stream(tender_acceptance_stream(read_stream(spark, source)), upsert_sink(table), f"{root}/checkpoint")
    return table.rows()


def run_charge_settlement(spark: SparkSession, source: str, root: str) -> DataFrame:
    agg, bad = charge_settlement_stream(read_stream(spark, source))
    table = result_table(spark, f"{root}/result", ["fiscal_year", "cost_group"], CHARGE_SETTLEMENT_SCHEMA)
    run_stream(agg, upsert_sink(table), f"{root}/checkpoint")
    quarantine = (bad.writeStream.format("parquet").outputMode("append")
                  .option("path", f"{root}/quarantine")
                  .option("checkpointLocation", f"{root}/quarantine_checkpoint")
                  .trigger(availableNow=True).start())
    quarantine.awaitTermination()
    return table.rows()


def run_shipment_on_time(spark: SparkSession, source: str, root: str) -> DataFrame:
    run_stream(shipment_state_stream(read_stream(spark, source)), on_time_sink(spark, root), f"{root}/checkpoint")
    return result_table(spark, f"{root}/result", ON_TIME_KEYS, ON_TIME_SCHEMA).rows()


def run_load_log_monitor(spark: SparkSession, log: DataFrame, root: str) -> DataFrame:
    table = result_table(spark, f"{root}/result", ["table_name"], LOAD_LOG_SCHEMA)
    run_stream(load_log_stream(log), upsert_sink(table), f"{root}/checkpoint")
    return table.rows()
