WITH spelled AS (
    SELECT carrier_id, upper(trim(carrier_name)) AS name, count(*) AS n
    FROM tender_events WHERE carrier_name IS NOT NULL GROUP BY ALL
), best AS (
    SELECT carrier_id, name, row_number() OVER (PARTITION BY carrier_id ORDER BY n DESC, name ASC) AS k FROM spelled
)
SELECT DISTINCT e.carrier_id, e.carrier_name, coalesce(b.name, e.carrier_name) AS canonical_name
FROM tender_events e LEFT JOIN best b ON b.carrier_id = e.carrier_id AND b.k = 1
