SELECT carrier_id, week_start, count(*) AS lanes, sum(total_count) AS offers,
       sum(accept_count) AS accepts, CAST(sum(expected_volume) AS DECIMAL(38,4)) AS expected_volume,
       sum(accept_count) / nullif(sum(expected_volume), 0)::DOUBLE AS tac
FROM ({tender_scorecard})
GROUP BY ALL
