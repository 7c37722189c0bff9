SELECT snapshot_year, tag, count(*) AS cell_count, count(*) FILTER (layer_count = 1) AS sole_cells,
       sum(pow(res * 111.32, 2) * cos(radians(north - (cell_row + 0.5) * res))) AS area_km2,
       sum(layer_value)::BIGINT AS value_sum,
       sum(layer_value) / sum(sum(layer_value)) OVER (PARTITION BY snapshot_year) AS value_share
FROM tag_layers JOIN totals USING (snapshot_year, cell_row, cell_col) JOIN standard_grid ON true
GROUP BY snapshot_year, tag
