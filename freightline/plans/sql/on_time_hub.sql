WITH e AS (
    SELECT *, right(shipment_id, 9) AS load_id, regexp_replace(carrier_id, '^0', '') AS carrier FROM shipment_events
), auctions AS (
    SELECT DISTINCT regexp_replace(load_id, '^0', '') AS load_id FROM freight_charges WHERE auction_flag = 'YES'
), loads AS (
    SELECT load_id, max(total_cost) AS cost, max(line_haul) AS haul FROM tender_events GROUP BY ALL
), awards AS (
    SELECT load_id, carrier_id, max(weekly_award) AS award FROM tender_events GROUP BY ALL
)
SELECT e.shipment_id, e.stage, e.event_seq, e.load_id,
       CASE WHEN regexp_full_match(e.carrier_id, '[0-9]+') THEN try_cast(e.carrier_id AS BIGINT) END AS carrier_number,
       try_strptime(e.order_date || ' ' || e.order_time, '%Y%m%d %H%M%S') AS order_ts,
       e.event_time,
       min(e.event_time) OVER (PARTITION BY e.load_id, e.stage) AS first_event_ts,
       max(e.event_time) OVER (PARTITION BY e.load_id, e.stage) AS last_event_ts,
       CASE WHEN a.load_id IS NULL THEN 'N' ELSE 'Y' END AS auction,
       l.cost AS max_total_cost, l.haul AS max_line_haul,
       CASE WHEN w.award > 0.01 THEN 1 ELSE 0 END AS "primary",
       TIMESTAMP '2020-01-06 00:00:00' AS loaded_at
FROM e LEFT JOIN auctions a ON a.load_id = e.load_id
       LEFT JOIN loads l ON l.load_id = e.load_id
       LEFT JOIN awards w ON w.load_id = e.load_id AND w.carrier_id = e.carrier
