WITH m AS (
    SELECT load_id, subsector, delivery_id, product_group, max(su) AS su
    FROM ({charge_lines_typed}) WHERE assigned GROUP BY ALL
)
SELECT load_id, subsector, CAST(sum(su) AS DECIMAL(38,8)) AS su FROM m GROUP BY ALL
