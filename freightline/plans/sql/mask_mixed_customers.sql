SELECT carrier_id, service, lane, week_start, count(DISTINCT customer_id) AS customers,
       CASE WHEN count(DISTINCT customer_id) > 1 THEN '*' ELSE min(customer_id) END AS customer_id,
       CASE WHEN count(DISTINCT customer_id) > 1 THEN '*' ELSE min(customer_name) END AS customer_name,
       CASE WHEN count(DISTINCT customer_id) > 1 THEN '*' ELSE min(origin_site || '-' || dest_location) END
           AS customer_lane
FROM ({resolved_tender_rows})
GROUP BY ALL
