WITH g AS (
    SELECT carrier_id, service, lane, week_start,
           sum(total_count) AS total_count, sum(accept_count) AS accept_count,
           min(weekly_award) AS award,
           CASE WHEN count(DISTINCT customer_id) = 0 THEN NULL
                WHEN count(DISTINCT customer_id) > 1 THEN '*'
                ELSE min(customer_id) END AS customer_id
    FROM ({resolved_tender_rows})
    WHERE lane IS NOT NULL AND week_start IS NOT NULL
    GROUP BY ALL HAVING sum(total_count) > 0
), m AS (
    SELECT *, CAST(CASE WHEN award IS NULL THEN total_count
                        ELSE least(award, total_count) END AS DECIMAL(38,4)) AS expected_volume
    FROM g
)
SELECT carrier_id, service, lane, week_start, customer_id, total_count, accept_count,
       total_count - accept_count AS reject_count,
       accept_count / nullif(total_count, 0)::DOUBLE AS accept_percent,
       (total_count - accept_count) / nullif(total_count, 0)::DOUBLE AS reject_percent,
       award, expected_volume,
       CAST(greatest(0, expected_volume - accept_count) AS DECIMAL(38,4)) AS rejects_below_award,
       accept_count / nullif(expected_volume, 0)::DOUBLE AS weekly_tac
FROM m
