WITH ev AS (
    SELECT *,
           substr(rtrim(replace(CASE WHEN origin_site IS NULL OR origin_site = '' THEN origin_zone ELSE origin_site END, '&', '')), 1, 20)
           || '-' ||
           substr(rtrim(replace(CASE WHEN dest_site IS NULL OR dest_site = '' THEN dest_zone ELSE dest_site END, '&', '')), 1, 20)
           AS clane
    FROM ({resolved_tender_rows})
), t AS (
    SELECT l.*, CASE WHEN dayofweek(l.report_date) = 1 THEN l.report_date
                     ELSE coalesce(c.week_start, l.report_date) END AS report_week
    FROM tariff_lines l LEFT JOIN ship_calendar c ON c.day = l.report_date
), tl AS (
    SELECT t.*,
           substr(rtrim(replace(CASE WHEN origin_site IS NULL OR origin_site = '' THEN origin_zone ELSE origin_site END, '&', '')), 1, 20)
           || '-' ||
           substr(rtrim(replace(CASE WHEN dest_site IS NULL OR dest_site = '' THEN dest_zone ELSE dest_site END, '&', '')), 1, 20)
           AS clane,
           substr(carrier_id, 3, 8) AS carrier8
    FROM t
), m AS (
    SELECT clane, report_week, report_date, carrier8, service, origin_zone, dest_zone, origin_site, dest_site,
           max(award) AS a
    FROM tl GROUP BY ALL
), aw AS (
    SELECT clane, report_week, carrier8, service, sum(a) AS award FROM m
    GROUP BY clane, report_week, carrier8, service, report_date
    QUALIFY row_number() OVER (PARTITION BY clane, report_week, carrier8, service ORDER BY report_date DESC) = 1
), g AS (
    SELECT e.clane AS lane, e.week_start, e.carrier_id, e.service,
           sum(e.total_count) AS offers, sum(e.accept_count) AS accepts,
           max(aw.award) AS award, min(e.allocation_type) AS allocation_type,
           coalesce(sum(e.total_count) FILTER (WHERE e.weekday_name = 'Monday'), 0) AS o_mon,
           coalesce(sum(e.total_count) FILTER (WHERE e.weekday_name = 'Tuesday'), 0) AS o_tue,
           coalesce(sum(e.total_count) FILTER (WHERE e.weekday_name = 'Wednesday'), 0) AS o_wed,
           coalesce(sum(e.total_count) FILTER (WHERE e.weekday_name = 'Thursday'), 0) AS o_thu,
           coalesce(sum(e.total_count) FILTER (WHERE e.weekday_name = 'Friday'), 0) AS o_fri,
           coalesce(sum(e.total_count) FILTER (WHERE e.weekday_name = 'Saturday'), 0) AS o_sat,
           coalesce(sum(e.total_count) FILTER (WHERE e.weekday_name = 'Sunday'), 0) AS o_sun,
           max(cap_mon) AS c_mon, max(cap_tue) AS c_tue, max(cap_wed) AS c_wed, max(cap_thu) AS c_thu,
           max(cap_fri) AS c_fri, max(cap_sat) AS c_sat, max(cap_sun) AS c_sun
    FROM ev e LEFT JOIN aw ON aw.clane = e.clane AND aw.report_week = e.week_start
                          AND aw.carrier8 = e.carrier_id AND aw.service = e.service
    GROUP BY ALL HAVING sum(e.total_count) > 0
), x AS (
    SELECT *, CAST(CASE
        WHEN allocation_type IS NULL THEN NULL
        WHEN allocation_type = 'Daily' THEN
            (CASE WHEN c_mon IS NULL THEN o_mon ELSE least(c_mon, o_mon) END)
          + (CASE WHEN c_tue IS NULL THEN o_tue ELSE least(c_tue, o_tue) END)
          + (CASE WHEN c_wed IS NULL THEN o_wed ELSE least(c_wed, o_wed) END)
          + (CASE WHEN c_thu IS NULL THEN o_thu ELSE least(c_thu, o_thu) END)
          + (CASE WHEN c_fri IS NULL THEN o_fri ELSE least(c_fri, o_fri) END)
          + (CASE WHEN c_sat IS NULL THEN o_sat ELSE least(c_sat, o_sat) END)
          + (CASE WHEN c_sun IS NULL THEN o_sun ELSE least(c_sun, o_sun) END)
        WHEN award IS NULL THEN offers
        ELSE least(award, offers) END AS DECIMAL(38,4)) AS expected_volume
    FROM g
)
SELECT lane, week_start, carrier_id, service, offers, accepts, CAST(award AS DECIMAL(38,4)) AS award,
       allocation_type, expected_volume,
       CAST(CASE WHEN allocation_type IS NULL OR allocation_type = 'Daily' THEN NULL
                 ELSE greatest(0, expected_volume - accepts) END AS DECIMAL(38,4)) AS shortfall
FROM x
