WITH years AS (
    SELECT DISTINCT snapshot_year FROM run_requests WHERE snapshot_year IS NOT NULL
), available AS (
    SELECT mirror, snapshot_date, url FROM snapshot_listing WHERE status = 200
    UNION ALL
    SELECT mirror, snapshot_date, redirect_url FROM snapshot_listing
    WHERE status = 302 AND redirect_status = 200 AND redirect_url IS NOT NULL
), best AS (
    SELECT *, (make_date(snapshot_year, 12, 31) - snapshot_date)::INT AS age_days
    FROM years, available
    WHERE mirror = 'pbf' AND snapshot_year >= 2020 AND age_days BETWEEN 0 AND 6
       OR mirror = 'archive' AND age_days BETWEEN 0 AND 60
    QUALIFY row_number() OVER (PARTITION BY snapshot_year ORDER BY mirror <> 'pbf', age_days, url) = 1
)
SELECT snapshot_year, url IS NOT NULL AS found, mirror, snapshot_date, age_days, url
FROM years LEFT JOIN best USING (snapshot_year)
