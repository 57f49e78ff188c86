SELECT DISTINCT load_id, charge_code, accessorial_reason, freight_type, ship_date, created_date,
       origin_zone, dest_zone, carrier_name, subsector,
       replace(replace(subsector, ' SUB-SECTOR', ''), ' SUBSECTOR', '') AS subsector_clean,
       TRY_CAST(trim(cost_usd) AS DECIMAL(30,4)) AS cost,
       'FY' || lpad((year(ship_date - INTERVAL 6 MONTH) % 100)::VARCHAR, 2, '0')
            || lpad(((year(ship_date - INTERVAL 6 MONTH) + 1) % 100)::VARCHAR, 2, '0') AS fiscal_year
FROM freight_charges
WHERE ship_date <= DATE '2020-03-01' - INTERVAL 14 DAY
  AND charge_code IS NOT NULL
  AND charge_code NOT IN ('FA_A', 'SCS', 'FTP', 'TSC', 'DIST', 'DLTL', 'FLAT', 'SPOT',
                          'FSC', 'FUE', 'FSCM', 'FSUR', 'DFS', 'FSCI',
                          'DST', 'LHL', 'LHC', 'TRK', 'BASE', 'MINC', 'FRT', 'CONT', 'LINE')
