WITH nearest AS (
    SELECT cell_row + down AS near_row, cell_col + across AS near_col,
           min(greatest(abs(down), abs(across)))::INT AS distance
    FROM latest_totals, generate_series(-10, 10) a(down), generate_series(-10, 10) b(across) GROUP BY ALL
)
SELECT near_row // 256 AS block_row, near_col // 256 AS block_col, distance, count(*) AS cell_count
FROM nearest WHERE near_row BETWEEN 0 AND 65307 AND near_col BETWEEN 0 AND 133583 GROUP BY ALL
