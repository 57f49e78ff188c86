WITH l AS (
    SELECT load_id, min(origin_zone) AS origin_zone, min(dest_zone) AS dest_zone,
           min(year(ship_date)) AS year,
           sum(cost_usd) FILTER (WHERE cost_group = 'DST') AS cost, max(distance) AS miles
    FROM ({charge_lines_typed}) WHERE assigned GROUP BY ALL
)
SELECT origin_zone, dest_zone, CAST(year AS INTEGER) AS year, count(*) AS loads,
       CAST(sum(cost) AS DECIMAL(38,8)) AS cost, CAST(sum(miles) AS DECIMAL(38,8)) AS miles,
       sum(cost)::DOUBLE / sum(miles)::DOUBLE AS cost_per_mile
FROM l WHERE cost IS NOT NULL AND miles > 0 GROUP BY ALL
