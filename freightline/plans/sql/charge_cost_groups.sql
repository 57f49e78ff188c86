SELECT cost_group, subsector, CAST(sum(cost_usd) AS DECIMAL(38,8)) AS cost_usd, count(*) AS lines
FROM ({charge_lines_typed}) GROUP BY ALL
