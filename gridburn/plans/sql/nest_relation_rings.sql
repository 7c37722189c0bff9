WITH positions AS (
    SELECT relation_id, first_way_id AS ring, way_count, step, lon AS xa, lat AS ya,
           lead(lon) OVER along AS xb, lead(lat) OVER along AS yb
    FROM (SELECT relation_id, first_way_id, len(way_ids) AS way_count,
                 unnest(node_ids) AS node_id, generate_subscripts(node_ids, 1) AS step
          FROM relation_rings) JOIN map_nodes USING (node_id)
    WINDOW along AS (PARTITION BY relation_id, first_way_id ORDER BY step)
), edges AS MATERIALIZED (
    SELECT * FROM positions WHERE xb IS NOT NULL
), points AS (
    SELECT relation_id, ring, 0 AS turn, step, xa AS x, ya AS y FROM edges
    UNION ALL SELECT relation_id, ring, 1, step, (xa + xb) / 2, (ya + yb) / 2 FROM edges
), rays AS (
    SELECT relation_id, p.ring, e.ring AS other, turn, p.step,
           bool_or((xa - x) * (yb - y) = (xb - x) * (ya - y) AND (xa - x) * (xb - x) + (ya - y) * (yb - y) <= 0)
               AS is_on_ring,
           count(*) FILTER ((ya > y) <> (yb > y) AND ((xa - x) * (yb - y) > (xb - x) * (ya - y)) = (yb > y))
               AS crossings
    FROM points p JOIN edges e USING (relation_id) WHERE p.ring <> e.ring GROUP BY ALL
), enclosed AS (
    SELECT relation_id, ring, other FROM rays WHERE NOT is_on_ring
    GROUP BY ALL HAVING first(crossings ORDER BY turn, step) % 2 = 1
), depths AS (
    SELECT relation_id, ring, count(*) AS depth FROM enclosed GROUP BY ALL
), holes AS (
    SELECT e.relation_id, e.ring, first(other ORDER BY coalesce(around.depth, 0) DESC, other) AS shell
    FROM enclosed e JOIN depths own USING (relation_id, ring)
    LEFT JOIN depths around ON around.relation_id = e.relation_id AND around.ring = other
    WHERE own.depth % 2 = 1 AND coalesce(around.depth, 0) % 2 = 0 GROUP BY ALL
)
SELECT relation_id, ring AS first_way_id, way_count, count(*) AS segment_count, shell IS NOT NULL AS is_hole,
       coalesce(shell, ring) AS shell_way_id, min(xa) AS xmin, min(ya) AS ymin, max(xa) AS xmax, max(ya) AS ymax
FROM edges LEFT JOIN holes USING (relation_id, ring) GROUP BY ALL
