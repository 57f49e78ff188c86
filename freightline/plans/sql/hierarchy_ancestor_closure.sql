WITH RECURSIVE pairs AS (
    SELECT unnest([id_1, id_2, id_3, id_4, id_5, id_6, id_7, id_8, id_9, id_10, id_11]) AS parent,
           unnest([id_2, id_3, id_4, id_5, id_6, id_7, id_8, id_9, id_10, id_11, id_12]) AS child
    FROM hierarchy_paths WHERE hierarchy_id = '656' AND is_current = 'Y'
), links AS (
    SELECT DISTINCT child, parent FROM pairs WHERE parent <> '' AND child <> '' AND parent <> child
), up AS (
    SELECT child AS node, parent AS ancestor, 1 AS distance FROM links
    UNION
    SELECT up.node, links.parent, up.distance + 1
    FROM up JOIN links ON links.child = up.ancestor WHERE up.distance < 40
)
SELECT node AS node_id, ancestor AS ancestor_id, min(distance) AS distance
FROM up WHERE node <> ancestor GROUP BY ALL
