SELECT snapshot_year, cell_row, cell_col, sum(layer_value)::BIGINT AS total, count(*)::INT AS layer_count
FROM tag_layers GROUP BY ALL
