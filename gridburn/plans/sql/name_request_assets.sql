SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY tag IS NOT NULL, stem || '.tif', tag)::INT
           AS upload_order,
       tag, res_m, stem || '.tif' AS file_name, collection_id, asset_id
FROM request_assets
