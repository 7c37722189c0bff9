SELECT asset_id, snapshot_year, tag IS NULL AS is_total,
       count(DISTINCT request_id) AS request_count, min(request_id) AS first_request_id
FROM request_assets WHERE asset_id NOT IN (SELECT asset_id FROM asset_catalog) GROUP BY ALL
