SELECT * FROM totals WHERE snapshot_year = (SELECT max(snapshot_year) FROM tile_pixels)
