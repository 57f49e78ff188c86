"""Physical plans stay JVM-side and free of Cartesian products."""

from __future__ import annotations

import re

import pytest

from freightline.plans import awards, costs, hierarchy, products, quality, shipments, tenders

JOBS = [
    tenders.tender_scorecard_job, tenders.tender_scorecard_detail_job,
    tenders.weekday_tender_counts_job, tenders.complete_week_flags_job,
    tenders.approx_heavy_lanes_job, tenders.carrier_shipment_dashboard_job,
    awards.award_compliance_job, awards.tariff_report_job, awards.award_detail_with_summary_job,
    costs.cost_decomposition_job, costs.subsector_cost_job, costs.charge_anomaly_scores_job,
    shipments.on_time_hub_job, hierarchy.hierarchy_buckets_job, products.product_attribute_pivot_job,
    quality.duplicate_row_audit_job,
]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_has_no_python_or_cartesian_step(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    for op in FORBIDDEN:
        assert op not in text, op


def test_scan_reads_only_needed_columns(spark, sf0001):
    text = plan_text(tenders.tender_response_latency_job(spark, sf0001))
    assert "ReadSchema: struct<load_id:string,carrier_id:string,service:string,event_type:string," \
           "event_ts:timestamp_ntz>" in text.replace("\n", " ")
    assert "customer_name" not in text


def test_tender_resolution_shuffles_events_once(spark, sf0001):
    events = spark.read.parquet(f"{sf0001}/tender_events.parquet")
    cal = spark.read.parquet(f"{sf0001}/ship_calendar.parquet")
    text = plan_text(tenders.resolve_tenders(events, cal))
    assert text.count("Exchange hashpartitioning") == 1


def test_tender_merge_shuffles_no_whole_events(spark, sf0001, capsys):
    events = spark.read.parquet(f"{sf0001}/tender_events.parquet")
    cal = spark.read.parquet(f"{sf0001}/ship_calendar.parquet")
    tenders.upsert_tender_fact(tenders.tender_fact(events, cal).limit(0), events, events, cal).explain("formatted")
    widths = [int(n) for n in re.findall(r"\) Exchange\nInput \[(\d+)\]", capsys.readouterr().out)]
    assert widths and max(widths) <= len(tenders.FACT_COLUMNS) < len(events.columns)


def test_hierarchy_links_read_the_paths_once(spark, sf0001):
    text = plan_text(hierarchy.hierarchy_links(spark.read.parquet(f"{sf0001}/hierarchy_paths.parquet")))
    assert text.count("FileScan") == 1
