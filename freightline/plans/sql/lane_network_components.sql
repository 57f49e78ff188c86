WITH RECURSIVE lanes AS (
    SELECT DISTINCT origin_location AS a, dest_location AS b FROM tender_events WHERE origin_location <> dest_location
), links AS (
    SELECT a, b FROM lanes UNION SELECT b, a FROM lanes
), reach AS (
    SELECT a, b FROM links
    UNION
    SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b
), labels AS (
    SELECT a AS location_id, min(b) AS component FROM reach GROUP BY ALL
)
SELECT location_id, component, count(*) OVER (PARTITION BY component) AS size FROM labels
