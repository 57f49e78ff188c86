-- Resolved tender rows: exact duplicates once, retired services remapped,
-- earliest offer and latest response per carrier, service and load (ties kept),
-- with the calendar week of the ship date.  Used as a prefix by the scorecards.
WITH dedup AS (
    SELECT DISTINCT * FROM tender_events
), remapped AS (
    SELECT * REPLACE (
        CASE WHEN ship_date >= DATE '2018-05-28' AND service = 'TLX' THEN 'TL'
             WHEN ship_date >= DATE '2018-05-28' AND service = 'TLZ' THEN 'TLDA'
             WHEN ship_date >= DATE '2018-05-28' AND service = 'DSX' THEN 'DSD'
             WHEN ship_date >= DATE '2018-05-28' AND service = 'IMX' THEN 'IMDL'
             ELSE service END AS service)
    FROM dedup
), keyed AS (
    SELECT *, coalesce(event_type IN ('TENDFRST', 'TENDOTHER'), false) AS offer
    FROM remapped
    WHERE carrier_id IS NOT NULL AND service IS NOT NULL AND load_id IS NOT NULL
      AND event_ts IS NOT NULL
), bounds AS (
    SELECT carrier_id, service, load_id,
           min(CASE WHEN offer THEN event_ts END) AS first_offer,
           max(CASE WHEN NOT offer THEN event_ts END) AS last_response
    FROM keyed GROUP BY ALL
), resolved AS (
    SELECT k.* FROM keyed k JOIN bounds b USING (carrier_id, service, load_id)
    WHERE (k.offer AND k.event_ts = b.first_offer)
       OR (NOT k.offer AND k.event_ts = b.last_response)
)
SELECT r.* EXCLUDE (ship_date),
       r.offer AS is_offer,
       CAST(CASE WHEN r.offer THEN 1 ELSE 0 END AS INTEGER) AS total_count,
       CAST(CASE WHEN r.event_type = 'TENDACC' THEN 1 ELSE 0 END AS INTEGER) AS accept_count,
       c.day AS ship_date, c.week_start, c.year, c.week,
       CASE WHEN c.day < DATE '2018-09-10' AND r.freight_type = 'CUSTOMER'
            THEN r.origin_site || '-' || (CASE WHEN r.country_to = 'CA' THEN substr(r.postal_final, 1, 6)
                                               WHEN r.country_to = 'US' THEN substr(r.postal_final, 1, 5) END)
            ELSE r.origin_site || '-' || r.dest_site END AS lane,
       CASE WHEN c.day >= DATE '2018-09-10' THEN r.origin_location || '-' || r.dest_location
            ELSE (CASE WHEN c.day < DATE '2018-09-10' AND r.freight_type = 'CUSTOMER'
                       THEN r.origin_site || '-' || (CASE WHEN r.country_to = 'CA' THEN substr(r.postal_final, 1, 6)
                                                          WHEN r.country_to = 'US' THEN substr(r.postal_final, 1, 5) END)
                       ELSE r.origin_site || '-' || r.dest_site END) END AS detail_lane
FROM resolved r LEFT JOIN ship_calendar c ON c.day = r.ship_date
