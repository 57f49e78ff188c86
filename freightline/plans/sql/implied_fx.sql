SELECT load_id, subsector,
       max(CASE WHEN cost_usd <> 0 THEN cost_local::DOUBLE / cost_usd::DOUBLE END) AS fx,
       max(currency) AS currency
FROM ({charge_lines_typed}) WHERE assigned GROUP BY ALL
