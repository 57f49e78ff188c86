WITH s AS (
    SELECT load_id, subsector, sum(steps) AS subsector_steps, min(distance) AS distance
    FROM ({charge_lines_typed}) WHERE assigned GROUP BY ALL
), l AS (
    SELECT load_id, sum(subsector_steps) AS load_steps FROM s GROUP BY ALL
)
SELECT s.load_id, s.subsector, CAST(subsector_steps AS DECIMAL(38,8)) AS subsector_steps,
       CAST(load_steps AS DECIMAL(38,8)) AS load_steps,
       CAST(subsector_steps::DOUBLE / nullif(load_steps, 0)::DOUBLE AS DECIMAL(38,6)) AS share,
       CAST(distance AS DECIMAL(30,8)) AS distance
FROM s JOIN l USING (load_id)
