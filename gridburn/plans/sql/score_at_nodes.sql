WITH points AS (
    SELECT node_id, TRY_CAST(floor((north - lat) / res) AS BIGINT) AS cell_row,
           TRY_CAST(floor((lon - west) / res) AS BIGINT) AS cell_col
    FROM standard_grid, map_nodes
    WHERE cardinality(tags) > 0 AND cell_row BETWEEN 0 AND height - 1 AND cell_col BETWEEN 0 AND width - 1
), latest AS (
    SELECT * FROM tag_layers WHERE snapshot_year = (SELECT max(snapshot_year) FROM tile_pixels)
)
SELECT node_id, cell_row, cell_col, coalesce(sum(layer_value), 0)::BIGINT AS total,
       coalesce(list(tag ORDER BY tag) FILTER (tag IS NOT NULL), []) AS layer_tags
FROM points LEFT JOIN latest USING (cell_row, cell_col) GROUP BY ALL
