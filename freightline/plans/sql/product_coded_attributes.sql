SELECT material_id,
       coalesce(string_agg(value, '' ORDER BY value) FILTER (WHERE attribute = 'Z01'), '') AS z01,
       coalesce(string_agg(value, '' ORDER BY value) FILTER (WHERE attribute = 'Z02'), '') AS z02,
       coalesce(string_agg(value, '' ORDER BY value) FILTER (WHERE attribute = 'Z03'), '') AS z03,
       coalesce(string_agg(value, '' ORDER BY value) FILTER (WHERE attribute = 'Z04'), '') AS z04,
       coalesce(string_agg(value, '' ORDER BY value) FILTER (WHERE attribute = 'Z05'), '') AS z05,
       coalesce(string_agg(value, '' ORDER BY value) FILTER (WHERE attribute = 'Z06'), '') AS z06,
       coalesce(string_agg(value, '' ORDER BY value) FILTER (WHERE attribute = 'Z07'), '') AS z07,
       coalesce(string_agg(value, '' ORDER BY value) FILTER (WHERE attribute = 'Z08'), '') AS z08,
       coalesce(string_agg(value, '' ORDER BY value) FILTER (WHERE attribute = 'Z09'), '') AS z09,
       coalesce(string_agg(value, '' ORDER BY value) FILTER (WHERE attribute = 'Z10'), '') AS z10,
       coalesce(string_agg(value, '' ORDER BY value) FILTER (WHERE attribute = 'Z11'), '') AS z11,
       coalesce(string_agg(value, '' ORDER BY value) FILTER (WHERE attribute = 'Z12'), '') AS z12,
       coalesce(string_agg(value, '' ORDER BY value) FILTER (WHERE attribute = 'Z13'), '') AS z13,
       coalesce(string_agg(value, '' ORDER BY value) FILTER (WHERE attribute = 'Z14'), '') AS z14,
       coalesce(string_agg(value, '' ORDER BY value) FILTER (WHERE attribute = 'Z15'), '') AS z15,
       coalesce(string_agg(value, '' ORDER BY value) FILTER (WHERE attribute = 'Z16'), '') AS z16,
       coalesce(string_agg(value, '' ORDER BY value) FILTER (WHERE attribute = 'Z17'), '') AS z17,
       coalesce(string_agg(value, '' ORDER BY value) FILTER (WHERE attribute = 'Z18'), '') AS z18,
       coalesce(string_agg(value, '' ORDER BY value) FILTER (WHERE attribute = 'Z19'), '') AS z19,
       coalesce(string_agg(value, '' ORDER BY value) FILTER (WHERE attribute = 'Z20'), '') AS z20,
       coalesce(string_agg(value, '' ORDER BY value) FILTER (WHERE attribute = 'Z21'), '') AS z21,
       coalesce(string_agg(value, '' ORDER BY value) FILTER (WHERE attribute = 'Z22'), '') AS z22,
       coalesce(string_agg(value, '' ORDER BY value) FILTER (WHERE attribute = 'Z23'), '') AS z23,
       coalesce(string_agg(value, '' ORDER BY value) FILTER (WHERE attribute = 'Z24'), '') AS z24,
       coalesce(string_agg(value, '' ORDER BY value) FILTER (WHERE attribute = 'Z25'), '') AS z25,
       coalesce(string_agg(value, '' ORDER BY value) FILTER (WHERE attribute = 'Z26'), '') AS z26,
       coalesce(string_agg(value, '' ORDER BY value) FILTER (WHERE attribute = 'Z27'), '') AS z27,
       coalesce(string_agg(value, '' ORDER BY value) FILTER (WHERE attribute = 'Z28'), '') AS z28
FROM material_values WHERE attribute BETWEEN 'Z01' AND 'Z28' AND length(attribute) = 3
GROUP BY ALL
