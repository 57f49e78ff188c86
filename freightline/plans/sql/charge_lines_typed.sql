-- Charge lines with numbers read as decimal(30,8) and their cost group.
SELECT * REPLACE (
           TRY_CAST(trim(cost_usd) AS DECIMAL(30,8)) AS cost_usd,
           TRY_CAST(trim(cost_local) AS DECIMAL(30,8)) AS cost_local,
           TRY_CAST(trim(accrual) AS DECIMAL(30,8)) AS accrual,
           TRY_CAST(trim(su) AS DECIMAL(30,8)) AS su,
           TRY_CAST(trim(steps) AS DECIMAL(30,8)) AS steps,
           TRY_CAST(trim(distance) AS DECIMAL(30,8)) AS distance,
           TRY_CAST(trim(contract_rate) AS DECIMAL(30,8)) AS contract_rate),
       CASE WHEN charge_code IN ('FSC', 'FUE', 'FSCM', 'FSUR', 'DFS', 'FSCI') THEN 'FUEL'
            WHEN charge_code IN ('DST', 'LHL', 'LHC', 'TRK', 'BASE', 'MINC', 'FRT', 'CONT', 'LINE') THEN 'DST'
            WHEN charge_code IN ('EXM', 'SCS', 'FTP', 'TSC', 'DIST', 'DLTL', 'FLAT', 'SPOT', 'FA_A') THEN charge_code
            ELSE 'ACC' END AS cost_group,
       (load_id IS NOT NULL AND load_id NOT IN ('', 'MISSING')) AS assigned
FROM freight_charges
