WITH w AS (
    SELECT *, dense_rank() OVER (ORDER BY week_start DESC) AS week_rank FROM ({tender_scorecard_detail})
)
SELECT DISTINCT carrier_id, service, lane, detail_lane, origin_location, customer_l4_id, week_start,
       CAST(isoyear(week_start) * 100 + week(week_start) AS INTEGER) AS week_key,
       CAST(week_rank AS INTEGER) AS week_rank, total_count, accept_count, award, weekly_tac
FROM w WHERE week_rank <= 13
