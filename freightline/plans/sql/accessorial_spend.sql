WITH r AS ({accessorial_report}),
g AS (
    SELECT fiscal_year, charge_code, CAST(sum(cost) AS DECIMAL(38,4)) AS cost, count(*) AS lines,
           count(DISTINCT load_id) AS loads
    FROM r GROUP BY ALL
)
SELECT *, cost::DOUBLE / nullif(sum(cost) OVER (PARTITION BY fiscal_year), 0)::DOUBLE AS share FROM g
