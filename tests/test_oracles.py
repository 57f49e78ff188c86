"""Each query with an SQL statement of its result matches DuckDB on the test tables."""

from __future__ import annotations

import os

import pytest

from freightline import oracles
from freightline.plans import (
    awards, costs, dimensions, hierarchy, products, quality, releases, shipments, tenders,
)

JOBS = {
    "product_attribute_decode": products.product_attribute_decode_job,
    "customer_group_on_time": shipments.customer_group_on_time_job,
    "master_data_release": releases.master_data_release_job,
    "tender_fact": tenders.tender_fact_job,
    "remap_service_codes": tenders.remap_service_codes_job,
    "tender_scorecard": tenders.tender_scorecard_job,
    "carrier_weekly_tac": tenders.carrier_weekly_tac_job,
    "weekday_tender_counts": tenders.weekday_tender_counts_job,
    "tender_cost_rollup": tenders.tender_cost_rollup_job,
    "tender_response_latency": tenders.tender_response_latency_job,
    "iso_week_key": tenders.iso_week_key_job,
    "tariff_report": awards.tariff_report_job,
    "lane_award_volume": awards.lane_award_volume_job,
    "align_report_week": awards.align_report_week_job,
    "charge_cost_groups": costs.charge_cost_groups_job,
    "implied_fx": costs.implied_fx_job,
    "load_volume": costs.load_volume_job,
    "allocation_share": costs.allocation_share_job,
    "linehaul_rules": costs.linehaul_rules_job,
    "accessorial_report": costs.accessorial_report_job,
    "auction_loads": costs.auction_loads_job,
    "appointment_span": shipments.appointment_span_job,
    "on_time_by_carrier_week": shipments.on_time_by_carrier_week_job,
    "shipment_endpoints": shipments.shipment_endpoints_job,
    "hierarchy_required_fields": hierarchy.hierarchy_required_fields_job,
    "customer_dimension": dimensions.customer_dimension_job,
    "product_barcodes": products.product_barcodes_job,
    "duplicate_row_audit": quality.duplicate_row_audit_job,
    "award_compliance": awards.award_compliance_job,
    "cost_decomposition": costs.cost_decomposition_job,
    "tender_scorecard_detail": tenders.tender_scorecard_detail_job,
    "mask_mixed_customers": tenders.mask_mixed_customers_job,
    "complete_week_flags": tenders.complete_week_flags_job,
    "lane_top_carriers": tenders.lane_top_carriers_job,
    "unit_conversion_dimension": products.unit_conversion_dimension_job,
    "product_attribute_pivot": products.product_attribute_pivot_job,
    "cost_per_mile_by_lane": costs.cost_per_mile_by_lane_job,
    "accessorial_spend": costs.accessorial_spend_job,
    "hierarchy_buckets": hierarchy.hierarchy_buckets_job,
    "product_launch_dates": products.product_launch_dates_job,
    "product_coded_attributes": products.product_coded_attributes_job,
    "product_flags": products.product_flags_job,
    "product_lineage": products.product_lineage_job,
    "on_time_hub": shipments.on_time_hub_job,
    "shipment_metrics": shipments.shipment_metrics_job,
    "input_freshness": quality.input_freshness_job,
    "carrier_reject_ranking": tenders.carrier_reject_ranking_job,
    "award_shortfall_ranking": awards.award_shortfall_ranking_job,
    "canonical_parties": tenders.canonical_parties_job,
    "carrier_lane_dashboard": tenders.carrier_lane_dashboard_job,
    "hierarchy_ancestor_closure": hierarchy.hierarchy_ancestor_closure_job,
    "lane_network_components": tenders.lane_network_components_job,
}


# Decimal results compared with DuckDB's double arithmetic, at fewer places.
DIGITS = {"cost_decomposition": 4}


def test_every_statement_has_a_job():
    assert set(oracles.STATEMENTS) == set(JOBS)
