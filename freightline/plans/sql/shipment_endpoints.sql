WITH e AS (
    SELECT *, right(shipment_id, 9) AS load_id FROM shipment_events
), marked AS (
    SELECT *,
           row_number() OVER (PARTITION BY load_id, stage ORDER BY event_time ASC NULLS LAST,
                              event_seq ASC NULLS LAST, planned_end ASC NULLS LAST) AS from_start,
           row_number() OVER (PARTITION BY load_id, stage ORDER BY event_time DESC NULLS LAST,
                              event_seq DESC NULLS LAST, planned_end DESC NULLS LAST) AS from_end
    FROM e
), loads AS (
    SELECT load_id, min(origin_zone) AS zone, min(origin_location) AS start, min(dest_location) AS stop
    FROM tender_events GROUP BY ALL
)
SELECT shipment_id, stage, event_seq, m.load_id,
       CASE WHEN starts_with(l.zone, 'SF_') THEN l.zone
            ELSE (SELECT min(ship_from_site) FROM locations WHERE location_id = l.start) END AS origin,
       CASE WHEN regexp_matches(ship_to, '^[0-9]') THEN ship_to
            ELSE (SELECT min(location_name) FROM locations WHERE location_id = l.stop) END AS destination,
       CASE WHEN from_start = 1 THEN planned_end END AS first_planned_end,
       CASE WHEN from_end = 1 THEN planned_end END AS last_planned_end
FROM marked m LEFT JOIN loads l ON l.load_id = m.load_id
