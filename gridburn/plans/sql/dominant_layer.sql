SELECT snapshot_year, cell_row, cell_col, tag, layer_value, layer_value / sum(layer_value) OVER cell AS share
FROM tag_layers
WINDOW cell AS (PARTITION BY snapshot_year, cell_row, cell_col)
QUALIFY row_number() OVER (cell ORDER BY layer_value DESC, tag) = 1
