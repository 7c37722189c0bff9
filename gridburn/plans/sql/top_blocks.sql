WITH blocks AS (
    SELECT snapshot_year, cell_row // 256 AS block_row, cell_col // 256 AS block_col,
           sum(total)::BIGINT AS value_sum, count(*) AS cell_count, max(total) AS peak_total,
           first(cell_row ORDER BY total DESC, cell_row, cell_col) AS peak_row,
           first(cell_col ORDER BY total DESC, cell_row, cell_col) AS peak_col
    FROM totals GROUP BY ALL
)
SELECT snapshot_year,
       row_number() OVER (PARTITION BY snapshot_year ORDER BY value_sum DESC, block_row, block_col)::INT AS place,
       * EXCLUDE (snapshot_year)
FROM blocks QUALIFY place <= 20
