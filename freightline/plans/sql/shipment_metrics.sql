WITH e AS (
    SELECT *, coalesce(regexp_matches(ship_to, '^[0-9]'), false) AS customer,
           CASE WHEN actual_delivery = '' AND (first_appointment = '' OR requested_date = '') THEN 0 ELSE 1 END AS arrival
    FROM shipment_events
)
SELECT DISTINCT shipment_id, stage, event_seq, right(shipment_id, 9) AS load_id,
       CASE WHEN customer THEN 'CUSTOMER' ELSE 'INTERPLANT' END AS freight_class,
       CASE WHEN substr(ship_time, 3, 1) = ':' THEN ship_time
            ELSE substr(ship_time, 1, 2) || ':' || substr(ship_time, 3, 2) || ':' || substr(ship_time, 5, 2)
       END AS ship_clock,
       arrival AS arrival_measurable,
       CASE WHEN customer THEN 0 ELSE arrival END AS interplant_measurable,
       CASE WHEN load_ready = '' AND load_end = '' THEN 0 ELSE 1 END AS loading_measurable,
       CASE WHEN distance < 250 THEN '< 250' WHEN distance < 500 THEN '250 - 499'
            WHEN distance < 1000 THEN '500 - 1000' ELSE '> 1000' END AS distance_band,
       CASE WHEN child_shipment = '' THEN '' ELSE shipment_id END AS case_flag
FROM e
