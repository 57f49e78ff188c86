WITH c AS (SELECT * FROM ({charge_lines_typed}) WHERE assigned),
g AS (
    SELECT load_id, subsector,
           sum(steps) AS sub_steps, min(distance) AS distance, max(service) AS service,
           max(freight_type) AS freight_type, max(country_to) AS country_to,
           max(contract_rate) AS rate,
           max(CASE WHEN cost_usd <> 0 THEN cost_local / cost_usd END) AS fx,
           sum(coalesce(cost_usd, 0)) FILTER (WHERE cost_group IN ('DST', 'EXM', 'DLTL', 'FA_A', 'SCS', 'FTP', 'TSC', 'FLAT')) AS base,
           sum(coalesce(cost_usd, 0)) FILTER (WHERE cost_group = 'FA_A') AS fa_a,
           sum(coalesce(cost_usd, 0)) FILTER (WHERE cost_group = 'FUEL') AS fuel,
           sum(coalesce(cost_usd, 0)) FILTER (WHERE cost_group = 'ACC') AS acc,
           sum(coalesce(cost_usd, 0)) AS charged
    FROM c GROUP BY ALL
), s AS (
    SELECT *, sub_steps::DOUBLE / nullif(sum(sub_steps) OVER (PARTITION BY load_id), 0)::DOUBLE AS share,
           CASE WHEN freight_type = 'Customer' AND service = 'DSD' THEN 1
                WHEN service IS NULL OR service IN ('Null', '', 'HCPU', 'LTL', 'LTL7', 'MES6', 'METL', 'TLOC') THEN 1
                WHEN country_to = 'MX' THEN 1
                WHEN rate IS NULL THEN 0 WHEN rate = 0 THEN 1 WHEN rate > 0 THEN 2 ELSE 3 END AS rule
    FROM g
), lh AS (
    SELECT *, coalesce(base, 0) AS b,
           rate::DOUBLE / nullif(fx::DOUBLE, 0) * distance::DOUBLE * round(share, 6) AS r2
    FROM s
), parts AS (
    SELECT *,
           CASE WHEN rule = 1 THEN b WHEN rule = 2 THEN coalesce(r2, 0) ELSE 0 END AS line_haul,
           CASE WHEN rule = 0 THEN b ELSE 0 END AS unsourced,
           CASE WHEN rule = 2 AND r2 IS NOT NULL AND coalesce(fa_a, 0) = 0 THEN b - r2 ELSE 0 END AS carrier_mix,
           CASE WHEN rule = 2 AND r2 IS NOT NULL AND coalesce(fa_a, 0) <> 0 THEN b - r2 ELSE 0 END AS auction,
           coalesce(fuel, 0) AS f, coalesce(acc, 0) AS a
    FROM lh
)
SELECT load_id, subsector, CAST(rule AS INTEGER) AS rule, line_haul, unsourced, carrier_mix, auction,
       f AS fuel, a AS accessorial,
       line_haul + unsourced + carrier_mix + auction + f + a AS total,
       charged - (line_haul + unsourced + carrier_mix + auction + f + a) AS unallocated
FROM parts
