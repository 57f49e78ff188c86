WITH shipment AS (
    SELECT shipment_id, min(try_strptime(first_appointment, '%Y%m%d'))::DATE AS appointment,
           max(try_strptime(actual_delivery, '%Y%m%d'))::DATE AS delivered,
           min(ship_to) FILTER (regexp_matches(ship_to, '^[0-9]')) AS customer_id
    FROM shipment_events GROUP BY shipment_id
), names AS (
    SELECT customer_id, min(customer_name) AS name, min(customer_l4_name) AS account FROM tender_events GROUP BY customer_id
), grouped AS (
    SELECT CASE WHEN starts_with(name, 'Copperleaf') THEN account WHEN starts_with(name, 'Amberfield') THEN 'AMBERFIELD'
                WHEN starts_with(name, 'Brightwell') THEN 'BRIGHTWELL' WHEN starts_with(name, 'Dunmore') THEN 'DUNMORE'
                ELSE name END AS customer_group, date_trunc('month', appointment)::DATE AS month, delivered - appointment AS days
    FROM shipment LEFT JOIN names USING (customer_id)
    WHERE appointment IS NOT NULL AND delivered IS NOT NULL AND customer_id IS NOT NULL
)
SELECT customer_group, month, count(*) AS shipments, count(*) FILTER (days <= 0) AS on_time, count(*) FILTER (days > 0) AS late,
       100.0 * count(*) FILTER (days > 0) / count(*) AS late_pct, coalesce(sum(days) FILTER (days > 0), 0) AS days_late
FROM grouped GROUP BY customer_group, month
