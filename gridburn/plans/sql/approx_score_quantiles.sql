WITH groups AS (
    SELECT snapshot_year, tile_no, count(*) AS cell_count, list(total ORDER BY total) AS ascending
    FROM (SELECT *, (cell_row // 22264 * 6 + cell_col // 22264 + 1)::INT AS tile_no FROM totals)
    GROUP BY GROUPING SETS ((snapshot_year, tile_no), (snapshot_year))
)
SELECT snapshot_year, tile_no, percentile, cell_count, ascending[(percentile * cell_count + 99) // 100] AS approx_total
FROM groups, unnest([25, 50, 75, 90, 99]) wanted(percentile)
