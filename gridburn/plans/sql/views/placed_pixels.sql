-- Pixels above 0 of the 18 standard tiles that land on the standard grid.
SELECT *, (tile_no - 1) // 6 * 22264 + px_row AS cell_row, (tile_no - 1) % 6 * 22264 + px_col AS cell_col
FROM tile_pixels
WHERE tile_no BETWEEN 1 AND 18 AND pixel > 0
  AND (tile_no::HUGEINT - 1) // 6 * 22264 + px_row BETWEEN 0 AND 65307
  AND (tile_no::HUGEINT - 1) % 6 * 22264 + px_col BETWEEN 0 AND 133583
