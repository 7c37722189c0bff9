SELECT snapshot_year, tag, shard, tile_no, cell_row, cell_col, pixel,
       NOT (px_row BETWEEN 0 AND 22263 AND px_col BETWEEN 0 AND 22263) AS outside_tile
FROM placed_pixels
