-- Each ref of each way, with a position if it names a located node.
SELECT way_id, step, ref, lon, lat
FROM (SELECT way_id, unnest(refs) AS ref, generate_subscripts(refs, 1) AS step FROM map_ways)
LEFT JOIN (SELECT * FROM map_nodes WHERE isfinite(lon) AND isfinite(lat)) ON node_id = ref
