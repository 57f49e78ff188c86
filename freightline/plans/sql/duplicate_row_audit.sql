SELECT table_name, rows, distinct_rows, rows - distinct_rows AS duplicate_rows FROM (
SELECT 'tender_events' AS table_name, (SELECT count(*) FROM tender_events) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM tender_events)) AS distinct_rows
UNION ALL SELECT 'freight_charges', (SELECT count(*) FROM freight_charges),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM freight_charges))
UNION ALL SELECT 'tariff_lines', (SELECT count(*) FROM tariff_lines),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM tariff_lines))
UNION ALL SELECT 'material_units', (SELECT count(*) FROM material_units),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM material_units))
UNION ALL SELECT 'customer_master', (SELECT count(*) FROM customer_master),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_master))
)
