SELECT material_id,
       coalesce(string_agg(value, '' ORDER BY value) FILTER (WHERE attribute = 'SHIPSTART_US'), '') AS ship_start_us,
       coalesce(string_agg(value, '' ORDER BY value) FILTER (WHERE attribute = 'SHIPSTART_CA'), '') AS ship_start_ca
FROM material_values WHERE attribute IN ('SHIPSTART_US', 'SHIPSTART_CA')
GROUP BY ALL
