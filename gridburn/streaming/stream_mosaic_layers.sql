SELECT snapshot_year, tag, cell_row, cell_col, max(pixel) AS layer_value, max(written_at) AS last_written_at
FROM placed_pixels GROUP BY ALL
