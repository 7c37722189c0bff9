WITH entities AS (
    SELECT 'node' AS kind, node_id AS entity_id, tags FROM map_nodes
    UNION ALL SELECT 'way', way_id, tags FROM map_ways
    UNION ALL SELECT 'relation', relation_id, tags FROM map_relations
), matched AS (
    SELECT kind, entity_id FROM entities
    WHERE list_has_any(map_keys(tags), (SELECT list(split_part(tag, '=', 1)) FROM tag_weights))
), ways AS (
    SELECT entity_id AS way_id FROM matched WHERE kind = 'way'
    UNION
    SELECT member.ref FROM (
        SELECT unnest(members) AS member FROM map_relations
        WHERE relation_id IN (SELECT entity_id FROM matched WHERE kind = 'relation')
    ) WHERE member.kind = 'way'
), reasons AS (
    SELECT *, 'matched' AS reason FROM matched
    UNION ALL SELECT 'way', way_id, 'needed' FROM ways
    UNION ALL SELECT 'node', unnest(refs), 'needed' FROM map_ways JOIN ways USING (way_id)
)
SELECT kind, entity_id, min(reason) AS reason FROM entities JOIN reasons USING (kind, entity_id) GROUP BY ALL
