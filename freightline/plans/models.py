"""Predictions over the freight facts: tender acceptance, late delivery, lane spend.

Features are built with DataFrame joins and aggregates; the classifiers are
Spark MLlib logistic regressions, trained across the cluster.  The feature
tables are checkpointed to the shared folder before fitting, because the
optimiser passes over them many times.  Categorical
fields enter as smoothed training-period rates (target encoding): each
category's label rate blended with the overall rate by its row count, which
keeps the feature vector small however many carriers or lanes there are.
The encodings are aggregates of the training rows joined back by key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightline.functions import codes
from freightline.functions.dates import parse_date
from freightline.plans.tenders import resolve_tenders, with_lanes
from freightline.sources.sinks import work_dir
from freightline.sources.tables import read_table


def target_rate(train: DataFrame, key: Sequence[str] | str, label: str,
                name: str | None = None) -> DataFrame:
    """Label sum and count per key over the training rows."""
    keys = [key] if isinstance(key, str) else list(key)
    name = name or "rate_" + "_".join(keys)
    return (train.groupBy(*keys)
                 .agg(F.sum(label).alias(f"_{name}_s"), F.count(F.lit(1)).alias(f"_{name}_n")))


def encode(df: DataFrame, train: DataFrame, label: str, keys: Sequence[str | Sequence[str]],
           overall: float, out_of_fold: bool, strength: float = 20.0, folds: int = 5
           ) -> tuple[DataFrame, list[str]]:
    """Add a smoothed training label rate per categorical key.

    rate = (sum + strength * overall) / (count + strength).  Training rows
    (``out_of_fold``) are dealt into folds, and a row's rate comes from the
    other folds.  Taking out the row's own label alone would not do: then a
    rare key's rate is lower just where the label is 1, and gives it away.
    """
    if out_of_fold:
        fold = F.pmod(F.xxhash64(*train.columns), F.lit(folds)).alias("_fold")
        df = train = train.select("*", fold)
    names = []
    prior = F.lit(strength * overall)
    for key in keys:
        ks = [key] if isinstance(key, str) else list(key)
        name = "rate_" + "_".join(ks)
        stats = target_rate(train, ks, label, name)
        own = target_rate(train, [*ks, "_fold"], label, "own") if out_of_fold else None
        s = F.coalesce(F.col(f"_{name}_s"), F.lit(0)).cast("double")
        n = F.coalesce(F.col(f"_{name}_n"), F.lit(0)).cast("double")
        df = df.join(stats, ks, "left")
        if out_of_fold:
            df = df.join(own, [*ks, "_fold"], "left")
            s, n = s - F.coalesce("_own_s", F.lit(0)), n - F.coalesce("_own_n", F.lit(0))
        df = (df
                .withColumn(name, (s + prior) / (n + F.lit(strength)))
                .drop(f"_{name}_s", f"_{name}_n", "_own_s", "_own_n"))
        names.append(name)
    return df.drop("_fold"), names


def fit_predict(train: DataFrame, test: DataFrame, features: Sequence[str], label: str,
                reg: float = 0.01) -> DataFrame:
    """Logistic regression on standardised features; adds ``probability`` (double)."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="_raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="_features", labelCol=label, regParam=reg,
                            maxIter=100, probabilityCol="_prob")
    tr = assembler.transform(train).checkpoint()
    scaler_model = scaler.fit(tr)
    model = lr.fit(scaler_model.transform(tr))
    scored = model.transform(scaler_model.transform(assembler.transform(test)))
    return scored.withColumn("probability", vector_to_array("_prob")[1]) \
                 .drop("_raw", "_features", "_prob", "rawPrediction", "prediction")


def _fill(cols: Sequence[str]) -> dict[str, Column]:
    return {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cols}


# --------------------------------------------------------------------------
# Tender acceptance


def tender_offer_features(resolved: DataFrame) -> DataFrame:
    """One row per tender with an offer: offer-time fields and the accept label."""
    lanes = with_lanes(resolved)
    keys = ["carrier_id", "service", "load_id"]
    offer = F.col("is_offer")
    return lanes.groupBy(*keys).agg(
        F.max(F.when(offer, 1).otherwise(0)).alias("_has_offer"),
        F.max(F.when(~offer & (F.col("event_type") == codes.ACCEPT), 1).otherwise(0)).alias("label"),
        F.min(F.when(offer, F.col("ship_date"))).alias("ship_date"),
        F.min(F.when(offer, F.col("lane"))).alias("lane"),
        F.min(F.when(offer, F.col("origin_site"))).alias("origin_site"),
        F.min(F.when(offer, F.col("weekday_name"))).alias("weekday_name"),
        F.min(F.when(offer, F.col("freight_type"))).alias("freight_type"),
        F.max(F.when(offer, F.col("distance"))).alias("distance"),
        F.max(F.when(offer, F.col("weekly_award"))).alias("award"),
        F.max(F.when(offer & (F.col("event_type") == codes.FIRST_OFFER), 1).otherwise(0))
         .alias("first_offer"),
        F.min(F.when(offer, F.hour("event_ts"))).alias("offer_hour"),
        F.max(F.when(offer, F.coalesce(*[F.col(f"cap_{d}") for _, d in codes.WEEKDAYS])))
         .alias("cap"),
    ).filter(F.col("_has_offer") == 1).drop("_has_offer")


def acceptance_model(resolved: DataFrame, cutoff: dt.date = dt.date(2019, 7, 1)) -> DataFrame:
    """Probability that a tender is accepted, for tenders shipped from ``cutoff`` on."""
    rows = tender_offer_features(resolved).filter(F.col("ship_date").isNotNull())
    rows = rows.checkpoint()
    train = rows.filter(F.col("ship_date") < F.lit(cutoff))
    test = rows.filter(F.col("ship_date") >= F.lit(cutoff))
    overall = train.agg(F.avg("label")).first()[0] or 0.0
    cats = ["carrier_id", "service", "lane", "origin_site", "weekday_name", "freight_type",
            ["carrier_id", "service"], ["carrier_id", "lane"]]
    train_e, names = encode(train, train, "label", cats, overall, out_of_fold=True)
    test_e, _ = encode(test, train, "label", cats, overall, out_of_fold=False)
    numeric = ["distance", "award", "first_offer", "offer_hour", "cap"]
    train_e, test_e = train_e.withColumns(_fill(numeric)), test_e.withColumns(_fill(numeric))
    scored = fit_predict(train_e, test_e, names + numeric, "label")
    return scored.select("carrier_id", "service", "load_id", "probability",
                         F.col("label").cast("int"))


# --------------------------------------------------------------------------
# Late delivery


def shipment_features(events: DataFrame) -> DataFrame:
    """One row per measured shipment with pre-delivery fields and the late label."""
    planned = parse_date("planned_start_date")
    ordered = parse_date("order_date")
    per = events.groupBy("shipment_id").agg(
        F.min(parse_date("first_appointment")).alias("appointment"),
        F.max(parse_date("actual_delivery")).alias("delivered"),
        F.min("carrier_id").alias("carrier_id"), F.min("ship_to").alias("ship_to"),
        F.max("distance").alias("distance"), F.count_distinct("stage").alias("stages"),
        F.min(ordered).alias("ordered"), F.min(planned).alias("planned"),
        F.count(F.lit(1)).alias("events"))
    per = per.filter(F.col("appointment").isNotNull() & F.col("delivered").isNotNull())
    return per.withColumns({
        "label": (F.col("delivered") > F.col("appointment")).cast("int"),
        "lead_days": F.datediff("appointment", "ordered"),
        "slack_days": F.datediff("appointment", "planned"),
        "appt_weekday": F.dayofweek("appointment").cast("string"),
        "customer": F.col("ship_to").rlike("^[0-9]").cast("int"),
    })


def late_delivery_model(events: DataFrame, cutoff: dt.date = dt.date(2019, 7, 1)) -> DataFrame:
    rows = shipment_features(events).checkpoint()
    train = rows.filter(F.col("appointment") < F.lit(cutoff))
    test = rows.filter(F.col("appointment") >= F.lit(cutoff))
    overall = train.agg(F.avg("label")).first()[0] or 0.0
    cats = ["carrier_id", "ship_to", "appt_weekday"]
    train_e, names = encode(train, train, "label", cats, overall, out_of_fold=True)
    test_e, _ = encode(test, train, "label", cats, overall, out_of_fold=False)
    numeric = ["distance", "stages", "lead_days", "slack_days", "events", "customer"]
    train_e, test_e = train_e.withColumns(_fill(numeric)), test_e.withColumns(_fill(numeric))
    scored = fit_predict(train_e, test_e, names + numeric, "label")
    return scored.select("shipment_id", "probability", F.col("label").cast("int"))


# --------------------------------------------------------------------------
# Lane spend forecast


def weekly_lane_spend(resolved: DataFrame) -> DataFrame:
    """Line-haul spend of first offers per lane and week."""
    first = with_lanes(resolved).filter((F.col("event_type") == codes.FIRST_OFFER)
                                        & F.col("lane").isNotNull()
                                        & F.col("week_start").isNotNull())
    return first.groupBy("lane", "week_start").agg(
        F.sum(F.coalesce("line_haul", F.lit(0))).alias("spend"))


def lane_cost_forecast(resolved: DataFrame, cutoff: dt.date = dt.date(2019, 9, 30),
                       horizon: int = 13, history: int = 13) -> DataFrame:
    """Forecast each active lane's weekly line-haul spend for ``horizon`` weeks from ``cutoff``.

    The forecast is the median of the lane's last ``history`` training
    weeks, weeks without tenders counted as 0: the median minimises absolute
    error and resists the occasional very large week.  Each lane's weeks
    form a bounded array of ``history`` dates, so no cross product is built.
    """
    spend = weekly_lane_spend(resolved)
    first_hist = cutoff - dt.timedelta(weeks=history)
    recent = spend.filter((F.col("week_start") >= F.lit(first_hist))
                          & (F.col("week_start") < F.lit(cutoff)))
    active = recent.groupBy("lane").agg(F.sum("spend").alias("_s")).filter(F.col("_s") > 0) \
                   .select("lane")
    grid = active.select("lane", F.explode(F.sequence(
        F.lit(first_hist), F.lit(cutoff - dt.timedelta(weeks=1)),
        F.expr("interval 7 days"))).alias("week_start"))
    filled = grid.join(recent, ["lane", "week_start"], "left") \
                 .withColumn("spend", F.coalesce("spend", F.lit(0)).cast("double"))
    forecast = filled.groupBy("lane").agg(F.median("spend").alias("_f"))
    future = forecast.select("lane", "_f", F.explode(F.sequence(
        F.lit(cutoff), F.lit(cutoff + dt.timedelta(weeks=horizon - 1)),
        F.expr("interval 7 days"))).alias("week_start"))
    actual = spend.filter((F.col("week_start") >= F.lit(cutoff))
                          & (F.col("week_start") < F.lit(cutoff + dt.timedelta(weeks=horizon))))
    out = future.join(actual, ["lane", "week_start"], "left")
    return out.select("lane", "week_start", F.col("_f").cast("decimal(38,2)").alias("forecast"),
                      F.coalesce("spend", F.lit(0)).cast("decimal(38,2)").alias("actual"))


# --------------------------------------------------------------------------
# Jobs


def _resolved(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resolve_tenders(read_table(spark, tables_dir, "tender_events"),
                           read_table(spark, tables_dir, "ship_calendar"))


def acceptance_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    work_dir(spark)
    return acceptance_model(_resolved(spark, tables_dir))


def late_delivery_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    work_dir(spark)
    return late_delivery_model(read_table(spark, tables_dir, "shipment_events"))


def lane_cost_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lane_cost_forecast(_resolved(spark, tables_dir))



