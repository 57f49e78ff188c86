SELECT carrier_id, service, lane, week_start,
       sum(accept_count) FILTER (WHERE weekday_name = 'Monday') AS accept_mon,
       sum(total_count) FILTER (WHERE weekday_name = 'Monday') AS offer_mon,
       sum(accept_count) FILTER (WHERE weekday_name = 'Tuesday') AS accept_tue,
       sum(total_count) FILTER (WHERE weekday_name = 'Tuesday') AS offer_tue,
       sum(accept_count) FILTER (WHERE weekday_name = 'Wednesday') AS accept_wed,
       sum(total_count) FILTER (WHERE weekday_name = 'Wednesday') AS offer_wed,
       sum(accept_count) FILTER (WHERE weekday_name = 'Thursday') AS accept_thu,
       sum(total_count) FILTER (WHERE weekday_name = 'Thursday') AS offer_thu,
       sum(accept_count) FILTER (WHERE weekday_name = 'Friday') AS accept_fri,
       sum(total_count) FILTER (WHERE weekday_name = 'Friday') AS offer_fri,
       sum(accept_count) FILTER (WHERE weekday_name = 'Saturday') AS accept_sat,
       sum(total_count) FILTER (WHERE weekday_name = 'Saturday') AS offer_sat,
       sum(accept_count) FILTER (WHERE weekday_name = 'Sunday') AS accept_sun,
       sum(total_count) FILTER (WHERE weekday_name = 'Sunday') AS offer_sun
FROM ({resolved_tender_rows})
WHERE lane IS NOT NULL AND week_start IS NOT NULL
GROUP BY ALL HAVING sum(total_count) > 0
