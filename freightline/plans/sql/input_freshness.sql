SELECT source, latest, max_age_days, coalesce(latest >= DATE '2020-01-06' - max_age_days, false) AS fresh
FROM (
    SELECT 'tariff_lines' AS source, max(report_date) AS latest, 10 AS max_age_days FROM tariff_lines
    UNION ALL SELECT 'tender_events', max(event_ts)::DATE, 7 FROM tender_events
    UNION ALL SELECT 'freight_charges', max(created_date), 7 FROM freight_charges
    UNION ALL SELECT 'shipment_events', max(event_time)::DATE, 7 FROM shipment_events
)
