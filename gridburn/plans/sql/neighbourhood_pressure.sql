WITH reached AS (
    SELECT cell_row + down AS cell_row, cell_col + across AS cell_col, total AS value, down, across
    FROM latest_totals, generate_series(-3, 3) a(down), generate_series(-3, 3) b(across)
)
SELECT cell_row, cell_col, max(IF(down = 0 AND across = 0, value, 0)) AS total, sum(value)::BIGINT AS window_sum,
       sum(value) / ((least(cell_row, 3) + least(65307 - cell_row, 3) + 1)
                     * (least(cell_col, 3) + least(133583 - cell_col, 3) + 1)) AS window_mean
FROM reached WHERE cell_row BETWEEN 0 AND 65307 AND cell_col BETWEEN 0 AND 133583
GROUP BY cell_row, cell_col
