WITH earlier AS (SELECT * REPLACE (snapshot_year + 1 AS snapshot_year) FROM tag_layers)
SELECT snapshot_year, tag,
       count(*) FILTER (l.layer_value > 0 AND e.layer_value > 0) AS kept_cells,
       count(*) FILTER (e.layer_value IS NULL) AS gained_cells,
       count(*) FILTER (l.layer_value IS NULL) AS lost_cells,
       (gained_cells - lost_cells) / nullif(kept_cells + lost_cells, 0) AS growth
FROM tag_layers l FULL JOIN earlier e USING (snapshot_year, tag, cell_row, cell_col)
WHERE snapshot_year IN (SELECT snapshot_year FROM tile_pixels INTERSECT SELECT snapshot_year + 1 FROM tile_pixels)
GROUP BY snapshot_year, tag
