WITH w AS (SELECT week_start, count(*) AS rows FROM ({resolved_tender_rows}) GROUP BY ALL),
n AS (SELECT max(week_start) AS newest FROM w)
SELECT week_start,
       week_start IS NULL OR week_start < newest OR coalesce(newest = DATE '2019-12-30', false) AS complete,
       rows
FROM w, n
