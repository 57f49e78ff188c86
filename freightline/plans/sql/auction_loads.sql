SELECT DISTINCT regexp_replace(load_id, '^0', '') AS load_id, 'Y' AS auction
FROM freight_charges WHERE auction_flag = 'YES' AND load_id IS NOT NULL
