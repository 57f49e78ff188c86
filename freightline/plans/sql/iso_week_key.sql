SELECT DISTINCT ship_date,
       CAST(isoyear(ship_date) * 100 + week(ship_date) AS INTEGER) AS week_key,
       week(ship_date)::VARCHAR || '/' || isoyear(ship_date)::VARCHAR AS week_label
FROM tender_events WHERE ship_date IS NOT NULL
