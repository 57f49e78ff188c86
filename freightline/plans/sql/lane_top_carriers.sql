WITH s AS (
    SELECT lane, carrier_id, sum(accept_count) AS accepts, sum(total_count) AS offers
    FROM ({tender_scorecard}) GROUP BY ALL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY lane ORDER BY accepts DESC, offers DESC, carrier_id ASC) AS rank
    FROM s
)
SELECT lane, CAST(rank AS INTEGER) AS rank, carrier_id, accepts, offers FROM r WHERE rank <= 3
