WITH whole AS (
    SELECT way_id, list(lon ORDER BY step) AS lons, list(lat ORDER BY step) AS lats
    FROM way_steps GROUP BY way_id HAVING count(*) >= 2 AND count(lon) = count(*)
)
SELECT 'way' AS kind, way_id AS entity_id, lons, lats, len(refs) >= 4 AND refs[1] = refs[-1] AS is_closed
FROM map_ways JOIN whole USING (way_id)
WHERE cardinality(tags) > 0 AND (is_closed AND tags['area'] = 'yes') IS NOT TRUE
UNION ALL
SELECT 'node', node_id, [lon], [lat], false FROM map_nodes
WHERE cardinality(tags) > 0 AND isfinite(lon) AND isfinite(lat)
