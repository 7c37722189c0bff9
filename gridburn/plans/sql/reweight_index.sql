SELECT snapshot_year, cell_row, cell_col, sum(layer_value)::BIGINT AS total,
       coalesce(sum(draft_weight), 0)::BIGINT AS draft_total, draft_total - total AS delta
FROM tag_layers LEFT JOIN tag_weights USING (tag) GROUP BY snapshot_year, cell_row, cell_col
