SELECT snapshot_year, split_part(tag, '=', 1) AS tag_key, cell_row, cell_col,
       sum(layer_value)::BIGINT AS subtotal, count(*)::INT AS layer_count
FROM tag_layers GROUP BY ALL
