WITH s AS (
    SELECT week_start, carrier_id, coalesce(sum(shortfall), 0) AS shortfall_total, count(*) AS lanes
    FROM ({award_compliance}) GROUP BY ALL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY shortfall_total DESC, carrier_id ASC) AS rank FROM s
)
SELECT week_start, CAST(rank AS INTEGER) AS rank, carrier_id, shortfall_total, lanes FROM r WHERE rank <= 10
