WITH c AS (
    SELECT DISTINCT id_2 AS parent_id, id_3 AS child_id, name_3 AS child_name
    FROM hierarchy_paths
    WHERE hierarchy_id = '656' AND is_current = 'Y' AND id_1 = 'R0000000001'
      AND id_2 IN ('G000010000', 'G000010007')
), n AS (
    SELECT *, row_number() OVER (PARTITION BY parent_id
                                 ORDER BY child_name ASC NULLS FIRST, child_id ASC NULLS FIRST) AS rn
    FROM c
)
SELECT parent_id, child_id, child_name, CAST(rn AS INTEGER) AS rn,
       CASE WHEN rn <= 55000 THEN parent_id || '-LIST-' || lpad(CAST(ceil(rn / 5000) AS BIGINT)::VARCHAR, 2, '0')
            ELSE 'LIST-NEW' END AS bucket
FROM n
