WITH tiles AS (
    SELECT request_id, west, north, res, first_row, first_col,
           least(first_row + tile_side, height) AS stop_row, least(first_col + tile_side, width) AS stop_col
    FROM request_grids, range(0, height, tile_side) a(first_row), range(0, width, tile_side) b(first_col)
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY first_row, first_col) AS tile_no,
       first_row, first_col, stop_row - first_row AS height, stop_col - first_col AS width,
       round(west + first_col * res, 9) AS xmin, round(north - stop_row * res, 9) AS ymin,
       round(west + stop_col * res, 9) AS xmax, round(north - first_row * res, 9) AS ymax
FROM tiles
