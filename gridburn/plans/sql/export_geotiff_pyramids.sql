-- Without the column file_path. The files hold 32-bit floats.
WITH tile_cells AS (
    SELECT snapshot_year, (cell_row // 22264 * 6 + cell_col // 22264 + 1)::INT AS tile_no,
           cell_row % 22264 AS row, cell_col % 22264 AS col, total,
           least(22264, height - (cell_row - row)) AS tile_height, least(22264, width - (cell_col - col)) AS tile_width
    FROM standard_grid CROSS JOIN totals
), sums AS (
    SELECT snapshot_year, tile_no, tile_height, tile_width, level::INT AS level, 1::BIGINT << level AS f,
           row // f AS px_row, col // f AS px_col, sum(total) AS value_sum
    FROM tile_cells, generate_series(0, 8) levels(level) GROUP BY ALL
)
SELECT snapshot_year, tile_no, level, px_row, px_col,
       ceil(tile_width / f)::INT AS width, ceil(tile_height / f)::INT AS height,
       (value_sum / (least(f, tile_height - px_row * f) * least(f, tile_width - px_col * f)))::FLOAT::DOUBLE
           AS mean_value
FROM sums
