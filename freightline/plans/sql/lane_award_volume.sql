WITH r AS ({tariff_report}),
m AS (
    SELECT report_date, lane, origin_zone, dest_zone, origin_site, dest_site, carrier_id, service,
           max(award) AS a
    FROM r WHERE lane IS NOT NULL GROUP BY ALL
)
SELECT lane, report_date, CAST(sum(a) AS DECIMAL(38,4)) AS award_volume,
       count(DISTINCT carrier_id) AS carriers
FROM m GROUP BY ALL
