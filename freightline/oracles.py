"""Independent DuckDB statements of what some queries return.

The SQL files in ``freightline/plans/sql`` restate, in plain SQL over the
raw tables registered as views under their own names, the result of the
query of the same purpose.  The tests compare each Spark query with its
statement.  A file may embed another with ``{name}``; embedded files are
expanded recursively.
"""

from __future__ import annotations

import re
from importlib import resources

# Query name -> SQL file (without .sql) stating its result.
STATEMENTS = {
    "tender_fact": "tender_fact",
    "remap_service_codes": "remap_service_codes",
    "tender_scorecard": "tender_scorecard",
    "carrier_weekly_tac": "weekly_carrier_acceptance",
    "weekday_tender_counts": "weekday_tender_counts",
    "tender_cost_rollup": "tender_cost_rollup",
    "tender_response_latency": "tender_response_latency",
    "iso_week_key": "iso_week_key",
    "tariff_report": "tariff_report",
    "lane_award_volume": "lane_award_volume",
    "align_report_week": "align_report_week",
    "charge_cost_groups": "charge_cost_groups",
    "implied_fx": "implied_fx",
    "load_volume": "load_volume",
    "allocation_share": "allocation_share",
    "linehaul_rules": "linehaul_rules",
    "accessorial_report": "accessorial_report",
    "auction_loads": "auction_loads",
    "appointment_span": "appointment_span",
    "on_time_by_carrier_week": "on_time_by_carrier_week",
    "shipment_endpoints": "shipment_endpoints",
    "hierarchy_required_fields": "hierarchy_required_fields",
    "customer_dimension": "customer_dimension",
    "product_barcodes": "product_barcodes",
    "duplicate_row_audit": "duplicate_row_audit",
    "award_compliance": "award_compliance",
    "cost_decomposition": "cost_decomposition",
    "tender_scorecard_detail": "tender_scorecard_detail",
    "mask_mixed_customers": "mask_mixed_customers",
    "complete_week_flags": "complete_week_flags",
    "lane_top_carriers": "lane_top_carriers",
    "unit_conversion_dimension": "unit_conversion_dimension",
    "product_attribute_pivot": "product_attribute_pivot",
    "cost_per_mile_by_lane": "cost_per_mile_by_lane",
    "accessorial_spend": "accessorial_spend",
    "hierarchy_buckets": "hierarchy_buckets",
    "product_launch_dates": "product_launch_dates",
    "product_coded_attributes": "product_coded_attributes",
    "product_flags": "product_flags",
    "product_lineage": "product_lineage",
    "on_time_hub": "on_time_hub",
    "shipment_metrics": "shipment_metrics",
    "input_freshness": "input_freshness",
    "carrier_reject_ranking": "carrier_reject_ranking",
    "award_shortfall_ranking": "award_shortfall_ranking",
    "canonical_parties": "canonical_parties",
    "carrier_lane_dashboard": "carrier_lane_dashboard",
    "hierarchy_ancestor_closure": "hierarchy_ancestor_closure",
    "lane_network_components": "lane_network_components",
    "product_attribute_decode": "product_attribute_decode",
    "customer_group_on_time": "customer_group_on_time",
    "master_data_release": "master_data_references",
}

_PLACEHOLDER = re.compile(r"\{([a-z_]+)\}")


def statement(name: str) -> str:
    """The expanded SQL text of one file in ``freightline/plans/sql``."""
    text = resources.files("freightline.plans").joinpath("sql", f"{name}.sql").read_text()
    return _PLACEHOLDER.sub(lambda m: statement(m.group(1)), text)


def all_sql() -> dict[str, str]:
    return {query: statement(file) for query, file in STATEMENTS.items()}
