WITH sums AS (
    SELECT snapshot_year, level::INT AS level, 1::BIGINT << level AS f,
           cell_row // f AS coarse_row, cell_col // f AS coarse_col, sum(total)::BIGINT AS value_sum
    FROM totals, generate_series(1, 10) levels(level) GROUP BY ALL
)
SELECT snapshot_year, level, coarse_row, coarse_col, value_sum,
       least(f, height - coarse_row * f) * least(f, width - coarse_col * f) AS grid_cells,
       value_sum / grid_cells AS mean_value
FROM standard_grid, sums
