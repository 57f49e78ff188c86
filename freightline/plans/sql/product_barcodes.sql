SELECT material_id,
       coalesce(string_agg(barcode, '' ORDER BY barcode) FILTER (WHERE unit = 'GU'), '') AS barcode_gu,
       coalesce(string_agg(barcode, '' ORDER BY barcode) FILTER (WHERE unit = 'IT'), '') AS barcode_it,
       coalesce(string_agg(barcode, '' ORDER BY barcode) FILTER (WHERE unit = 'SW'), '') AS barcode_sw,
       coalesce(string_agg(barcode, '' ORDER BY barcode) FILTER (WHERE unit = 'CS'), '') AS barcode_cs,
       coalesce(string_agg(barcode, '' ORDER BY barcode) FILTER (WHERE unit = 'SU'), '') AS barcode_su,
       coalesce(string_agg(barcode, '' ORDER BY barcode) FILTER (WHERE unit = 'PAL'), '') AS barcode_pal,
       coalesce(string_agg(barcode, '' ORDER BY barcode) FILTER (WHERE unit = 'EA'), '') AS barcode_ea
FROM material_units WHERE unit IN ('GU', 'IT', 'SW', 'CS', 'SU', 'PAL', 'EA')
GROUP BY ALL
