WITH active AS (
    SELECT DISTINCT material_id FROM materials
    WHERE material_type = 'FERT'
      AND ((change_code IS NOT NULL AND change_code NOT IN ('I', 'U', 'D')) OR change_code IN ('I', 'U'))
)
SELECT u.material_id, u.unit,
       CASE WHEN u.denominator > 0 THEN CAST(u.numerator::DECIMAL(38,18) / u.denominator AS DECIMAL(38,18)) END AS alt_to_base,
       CASE WHEN u.numerator > 0 THEN CAST(u.denominator::DECIMAL(38,18) / u.numerator AS DECIMAL(38,18)) END AS base_to_alt,
       u.numerator, u.denominator
FROM material_units u JOIN active a USING (material_id)
WHERE u.change_code IS NOT NULL AND u.change_code <> 'D'
