"""Rules that a job keeps on rows made for it or on the test tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from freightline.operators.graph import ancestor_closure, connected_components
from freightline.plans import costs, quality, tenders
from freightline.streaming.running_totals import row_digest


def test_components_and_closure_of_a_long_chain_and_a_cycle(spark):
    n = 40
    edges = spark.createDataFrame([(i, i + 1) for i in range(n)] + [(100, 101), (101, 102), (102, 100)], "src int, dst int")
    got = {r.vertex: r.component for r in connected_components(edges).collect()}
    assert got == {**dict.fromkeys(range(n + 1), 0), **dict.fromkeys((100, 101, 102), 100)}
    links = edges.filter("src < 12 or src >= 100")
    pairs = {(r.node, r.ancestor, r.distance) for r in ancestor_closure(links, "src", "dst").collect()}
    chain = {(i, j, j - i) for i in range(12) for j in range(i + 1, 13)}
    assert pairs == chain | {(100 + i, 100 + (i + d) % 3, d) for i in range(3) for d in (1, 2)}


def test_subsector_cost_keeps_every_charge(spark, sf001):
    fact = costs.subsector_cost_job(spark, sf001)
    charges = spark.read.parquet(f"{sf001}/freight_charges.parquet")
    got = fact.filter("load_id is not null").agg(F.sum(F.col("total") + F.col("unallocated"))).first()[0]
    usd = F.coalesce("cost_usd", F.lit(0).cast("decimal(30,8)"))
    want = costs.assigned_lines(charges).agg(F.sum(usd)).first()[0]
    assert got == pytest.approx(want, abs=1)
    assert fact.filter("load_id is not null and subsector is null").count() > 0


def test_reconciliation_shows_lost_loads(spark):
    charged = spark.createDataFrame([("a", 5), ("b", 7)], "load_id string, charged int")
    parts = spark.createDataFrame([("a", 4, 1), ("c", 2, 0)], "load_id string, total int, unallocated int")
    got = {r.load_id: int(r.difference) for r in costs.compare_cost(charged, parts).collect()}
    assert got == {"a": 0, "b": 7, "c": -2}
    with pytest.raises(ValueError, match="does not reconcile"):
        costs.check_reconciliation(costs.compare_cost(charged, parts))


def test_lane_load_estimates_are_close(spark, sf001):
    resolved = tenders._resolved(spark, sf001)
    exact = tenders.with_lanes(resolved).groupBy("lane", "week_start").agg(F.count_distinct("load_id").alias("exact"))
    both = tenders.approx_lane_load_counts(resolved).join(exact, ["lane", "week_start"])
    assert both.count() > 0 and both.filter("abs(loads - exact) > 0.05 * exact").count() == 0


def test_dashboard_keeps_events_that_differ_in_the_fact(spark, sf001):
    resolved = tenders._resolved(spark, sf001)
    one = resolved.filter("event_type is not null and week_start is not null").limit(1)
    two = one.unionByName(one.withColumn("weekly_award", F.coalesce("weekly_award", F.lit(0)) + 1)).unionByName(one)
    places = spark.createDataFrame([], "postal string, location_id string, location_name string, state string")
    assert tenders.carrier_shipment_dashboard(two, one.select("week_start"), places).count() == 2


def test_load_completion_matches_null_names(spark):
    log = spark.createDataFrame([(None, dt.datetime(2024, 2, 1))], "table_name string, load_end timestamp_ntz")
    assert [r.complete for r in quality.load_completion(log, log.select("table_name"), "2024-01-15").collect()] == [True]


def test_digest_tells_microseconds_apart(spark):
    rows = [(dt.datetime(2024, 1, 1, 0, 0, 0, k),) for k in (1, 2)]
    for kind in ("timestamp", "timestamp_ntz"):
        df = spark.createDataFrame(rows, f"at {kind}")
        assert df.select(row_digest(df)).distinct().count() == 2
