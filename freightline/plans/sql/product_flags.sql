WITH latest AS (
    SELECT *, row_number() OVER (PARTITION BY material_id
                                 ORDER BY modified_ts DESC NULLS LAST, change_code ASC NULLS LAST) AS n
    FROM materials
)
SELECT material_id,
       CASE WHEN length(purpose_code || type_code) > 0 THEN 'Y' ELSE 'N' END AS customised,
       CASE WHEN lower(product_group) LIKE '%pg0%' THEN 'P' ELSE 'R' END AS channel
FROM latest WHERE n = 1
