WITH s AS (
    SELECT week_start, carrier_id, coalesce(sum(rejects_below_award), 0) AS rejects
    FROM ({tender_scorecard}) GROUP BY ALL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY rejects DESC, carrier_id ASC) AS rank FROM s
)
SELECT week_start, CAST(rank AS INTEGER) AS rank, carrier_id, rejects FROM r WHERE rank <= 5
