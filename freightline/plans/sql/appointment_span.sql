SELECT shipment_id, stage, event_seq, right(shipment_id, 9) AS load_id,
       min(event_time) OVER (PARTITION BY right(shipment_id, 9), stage) AS first_event_ts,
       max(event_time) OVER (PARTITION BY right(shipment_id, 9), stage) AS last_event_ts
FROM shipment_events
