SELECT t.report_date, t.carrier_id, t.service, t.origin_zone, t.dest_zone,
       CASE WHEN dayofweek(t.report_date) = 1 THEN t.report_date
            ELSE coalesce(c.week_start, t.report_date) END AS report_week
FROM tariff_lines t LEFT JOIN ship_calendar c ON c.day = t.report_date
