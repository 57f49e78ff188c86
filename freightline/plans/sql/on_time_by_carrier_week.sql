WITH s AS (
    SELECT shipment_id, min(try_strptime(first_appointment, '%Y%m%d')::DATE) AS appointment,
           max(try_strptime(actual_delivery, '%Y%m%d')::DATE) AS delivered,
           min(carrier_id) AS carrier_id
    FROM shipment_events GROUP BY ALL
)
SELECT carrier_id, date_trunc('week', appointment)::DATE AS week_start, count(*) AS shipments,
       count(*) FILTER (WHERE delivered <= appointment) AS on_time,
       100.0 * count(*) FILTER (WHERE delivered <= appointment) / count(*) AS on_time_pct
FROM s WHERE appointment IS NOT NULL AND delivered IS NOT NULL GROUP BY ALL
