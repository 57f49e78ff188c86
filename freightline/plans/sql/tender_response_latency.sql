WITH t AS (
    SELECT carrier_id, service, load_id,
           min(event_ts) FILTER (WHERE coalesce(event_type IN ('TENDFRST', 'TENDOTHER'), false)) AS f,
           max(event_ts) FILTER (WHERE NOT coalesce(event_type IN ('TENDFRST', 'TENDOTHER'), false)) AS l
    FROM tender_events
    WHERE carrier_id IS NOT NULL AND service IS NOT NULL AND load_id IS NOT NULL AND event_ts IS NOT NULL
    GROUP BY ALL
)
SELECT carrier_id, count(*) AS tenders,
       avg(epoch_us(l) - epoch_us(f)) / 3.6e9 AS mean_hours,
       max(epoch_us(l) - epoch_us(f)) / 3.6e9 AS max_hours
FROM t WHERE f IS NOT NULL AND l IS NOT NULL
GROUP BY ALL
