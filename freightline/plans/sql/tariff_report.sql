WITH t AS (
    SELECT report_date,
           CASE WHEN report_date >= DATE '2018-06-01' AND report_date < DATE '2018-09-10'
                THEN origin_site ELSE origin_zone END AS origin_zone,
           dest_zone, origin_site, dest_site, carrier_id, service, charge_code, rate, award,
           allocation_type
    FROM tariff_lines
), l AS (
    SELECT *,
           substr(CASE WHEN origin_site IS NULL OR origin_site = '' THEN origin_zone ELSE origin_site END, 1, 20)
           || '-' ||
           substr(CASE WHEN dest_site IS NULL OR dest_site = '' OR NOT (dest_site LIKE 'SF_%')
                       THEN dest_zone ELSE dest_site END, 1, 20) AS lane
    FROM t
), m AS (
    SELECT report_date, lane, origin_zone, dest_zone, origin_site, dest_site, carrier_id, service,
           max(award) AS a
    FROM l GROUP BY ALL
), s AS (
    SELECT report_date, lane, CAST(sum(a) AS DECIMAL(38,4)) AS lane_award FROM m
    WHERE lane IS NOT NULL GROUP BY ALL
)
SELECT l.*, s.lane_award FROM l LEFT JOIN s USING (report_date, lane)
