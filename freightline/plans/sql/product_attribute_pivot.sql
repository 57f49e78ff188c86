WITH v AS (
    SELECT material_id, attribute, CASE WHEN attribute = 'SIZE_ID' THEN value_id ELSE value END AS v
    FROM material_values
    WHERE attribute IN ('BRAND', 'SUBBRAND', 'FORM', 'SCENT', 'COLOR', 'PACK_TYPE', 'CLAIM', 'SEGMENT',
                        'CONCEPT', 'SIZE_ID')
)
SELECT material_id,
       coalesce(string_agg(v, '' ORDER BY v) FILTER (WHERE attribute = 'BRAND'), '') AS brand,
       coalesce(string_agg(v, '' ORDER BY v) FILTER (WHERE attribute = 'SUBBRAND'), '') AS subbrand,
       coalesce(string_agg(v, '' ORDER BY v) FILTER (WHERE attribute = 'FORM'), '') AS form,
       coalesce(string_agg(v, '' ORDER BY v) FILTER (WHERE attribute = 'SCENT'), '') AS scent,
       coalesce(string_agg(v, '' ORDER BY v) FILTER (WHERE attribute = 'COLOR'), '') AS color,
       coalesce(string_agg(v, '' ORDER BY v) FILTER (WHERE attribute = 'PACK_TYPE'), '') AS pack_type,
       coalesce(string_agg(v, '' ORDER BY v) FILTER (WHERE attribute = 'CLAIM'), '') AS claim,
       coalesce(string_agg(v, '' ORDER BY v) FILTER (WHERE attribute = 'SEGMENT'), '') AS segment,
       coalesce(string_agg(v, '' ORDER BY v) FILTER (WHERE attribute = 'CONCEPT'), '') AS concept,
       coalesce(string_agg(v, '' ORDER BY v) FILTER (WHERE attribute = 'SIZE_ID'), '') AS size_id
FROM v GROUP BY ALL
