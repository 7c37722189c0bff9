-- The rings of whole area relations. A walk starts from every way, and ends if it meets a smaller id.
WITH RECURSIVE members AS (
    SELECT DISTINCT relation_id, member.ref AS way_id
    FROM (SELECT relation_id, unnest(members) AS member FROM map_relations
          WHERE tags['type'] IN ('multipolygon', 'boundary'))
    WHERE member.kind = 'way'
), whole_ways AS (
    SELECT way_id, refs FROM map_ways
    WHERE way_id IN (SELECT way_id FROM way_steps GROUP BY way_id HAVING count(*) >= 2 AND count(lon) = count(*))
), legs AS (
    SELECT relation_id, way_id, unnest([refs, list_reverse(refs)]) AS refs, unnest([true, false]) AS is_forward
    FROM members LEFT JOIN whole_ways USING (way_id)
), broken AS (
    SELECT relation_id FROM legs GROUP BY relation_id, refs[1] HAVING count(refs[1]) <> 2
), walks AS (
    SELECT relation_id, [way_id] AS way_ids, refs AS node_ids
    FROM legs WHERE is_forward AND relation_id NOT IN (SELECT relation_id FROM broken)
    UNION ALL
    SELECT relation_id, list_append(way_ids, way_id), node_ids || refs[2:]
    FROM walks JOIN legs USING (relation_id)
    WHERE refs[1] = node_ids[-1] AND node_ids[1] <> node_ids[-1] AND way_id <> way_ids[-1] AND way_id > way_ids[1]
)
SELECT relation_id, way_ids[1] AS first_way_id, way_ids, node_ids FROM walks WHERE node_ids[1] = node_ids[-1]
