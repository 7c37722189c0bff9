WITH current_files AS (
    SELECT * FROM snapshot_files
    WHERE octet_length(content) > 0 AND (expected_bytes > 0 AND expected_bytes <> octet_length(content)) IS NOT TRUE
    QUALIFY file_id = max(file_id) OVER (PARTITION BY url, piece_no)
), statuses AS (
    SELECT snapshot_year,
           CASE WHEN NOT found THEN 'not_found'
                WHEN url NOT LIKE '%.pbf' AND url NOT LIKE '%.bz2' THEN 'unsupported'
                WHEN url NOT IN (SELECT url FROM snapshot_files) THEN 'missing'
                WHEN url IN (SELECT url FROM snapshot_files ANTI JOIN current_files USING (url, piece_no))
                    THEN 'incomplete'
                ELSE 'ready' END AS status,
           url, snapshot_date
    FROM picked_snapshots
), provenance AS (
    SELECT url, 'ready' AS status, count(*) AS piece_count,
           round_even(sum(octet_length(content)) * 100 / 1048576, 0) / 100 AS size_mb,
           max(fetched_at)::DATE AS download_date, bool_or(coalesce(resumed_from, 0) > 0) AS resumed,
           url LIKE '%.bz2' AS compressed
    FROM current_files GROUP BY url
)
SELECT * FROM statuses LEFT JOIN provenance USING (url, status)
