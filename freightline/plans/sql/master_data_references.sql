WITH marked AS (
    SELECT 'attribute_values' AS child, 'attribute,value_id' AS columns, 'attribute_labels' AS parent, c.rowid AS id,
           coalesce(attribute, '') = '' OR coalesce(value_id, '') = '' AS blank, attribute || '|' || value_id AS key,
           EXISTS (SELECT 1 FROM attribute_labels p WHERE p.attribute = c.attribute AND p.value_id = c.value_id) AS found
    FROM (SELECT *, row_number() OVER () AS rowid FROM attribute_values) c
    UNION ALL
    SELECT 'attribute_values', 'material_id', 'materials', rowid, coalesce(material_id, '') = '', material_id,
           material_id IN (SELECT material_id FROM materials WHERE material_id IS NOT NULL)
    FROM (SELECT *, row_number() OVER () AS rowid FROM attribute_values)
    UNION ALL
    SELECT 'vendor_companies', 'vendor_id', 'vendor_master', row_number() OVER (), coalesce(vendor_id, '') = '', vendor_id,
           vendor_id IN (SELECT vendor_id FROM vendor_master WHERE vendor_id IS NOT NULL) FROM vendor_companies
    UNION ALL
    SELECT 'material_units', 'material_id', 'materials', row_number() OVER (), coalesce(material_id, '') = '', material_id,
           material_id IN (SELECT material_id FROM materials WHERE material_id IS NOT NULL) FROM material_units
    UNION ALL
    SELECT 'material_values', 'material_id', 'materials', row_number() OVER (), coalesce(material_id, '') = '', material_id,
           material_id IN (SELECT material_id FROM materials WHERE material_id IS NOT NULL) FROM material_values
    UNION ALL
    SELECT 'materials', 'copied_from', 'materials', row_number() OVER (), coalesce(copied_from, '') = '', copied_from,
           copied_from IN (SELECT material_id FROM materials WHERE material_id IS NOT NULL) FROM materials
    UNION ALL
    SELECT 'hierarchy_paths', 'customer_id', 'customer_master', row_number() OVER (), coalesce(customer_id, '') = '', customer_id,
           customer_id IN (SELECT customer_id FROM customer_master WHERE customer_id IS NOT NULL) FROM hierarchy_paths
), judged AS (
    SELECT *, NOT blank AND NOT coalesce(found, false) AS orphan FROM marked
), sound AS (
    SELECT child, count(*) AS published
    FROM (SELECT child, id FROM judged GROUP BY child, id HAVING NOT bool_or(orphan)) GROUP BY child
)
SELECT child, columns, parent, count(*) AS rows, count(*) FILTER (blank) AS blank, count(*) FILTER (orphan) AS orphans,
       count(DISTINCT key) FILTER (orphan) AS missing_keys, coalesce(any_value(published), 0) AS published
FROM judged LEFT JOIN sound USING (child) GROUP BY child, columns, parent
