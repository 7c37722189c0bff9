SELECT snapshot_year, tag, cell_row, cell_col, max(pixel) AS layer_value FROM placed_pixels GROUP BY ALL
