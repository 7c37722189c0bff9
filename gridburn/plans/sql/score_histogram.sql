WITH counts AS (
    SELECT snapshot_year, total, count(*) AS cell_count FROM totals GROUP BY ALL
    UNION ALL
    SELECT snapshot_year, 0, 8724103872 - (SELECT count(*) FROM totals t WHERE t.snapshot_year = y.snapshot_year)
    FROM (SELECT DISTINCT snapshot_year FROM tile_pixels) y
)
SELECT *, sum(cell_count) OVER (PARTITION BY snapshot_year ORDER BY total DESC)::BIGINT AS cells_at_least
FROM counts
