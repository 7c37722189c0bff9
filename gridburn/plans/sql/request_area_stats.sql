WITH area_rows AS (
    SELECT request_id, count(*) AS cells, min(i) AS low, max(i) AS high
    FROM standard_grid g JOIN request_grids ON true, range(65308) a(i)
    WHERE g.north - (i + 0.5) * g.res BETWEEN ymin AND ymax GROUP BY ALL
), area_cols AS (
    SELECT request_id, count(*) AS cells, min(i) AS low, max(i) AS high
    FROM standard_grid g JOIN request_grids ON true, range(133584) a(i)
    WHERE g.west + (i + 0.5) * g.res BETWEEN xmin AND xmax GROUP BY ALL
)
SELECT request_id, coalesce(r.cells * c.cells, 0) AS grid_cells, count(total) AS scored_cells,
       coalesce(sum(total), 0)::BIGINT AS value_sum, coalesce(max(total), 0) AS max_total,
       coalesce(sum(total), 0) / (r.cells * c.cells) AS mean_total
FROM request_grids q LEFT JOIN area_rows r USING (request_id) LEFT JOIN area_cols c USING (request_id)
LEFT JOIN totals t ON t.snapshot_year = q.snapshot_year
    AND cell_row BETWEEN r.low AND r.high AND cell_col BETWEEN c.low AND c.high
GROUP BY request_id, r.cells, c.cells
