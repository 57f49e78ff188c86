SELECT count(*) AS rows,
       count(*) FILTER (WHERE id_1 IS NULL OR id_2 IS NULL OR id_3 IS NULL) AS missing,
       count(*) FILTER (WHERE id_1 IS NULL OR id_2 IS NULL OR id_3 IS NULL) = 0 AS passed
FROM hierarchy_paths
