WITH rasters AS (
    SELECT snapshot_year, tag FROM placed_pixels UNION SELECT snapshot_year, NULL FROM placed_pixels
)
SELECT request_id, snapshot_year, tag, res_m,
       coalesce(translate(tag, '=:/@', '____') || '_global', 'infra')
           || format('_{}_{}m', snapshot_year, res_m) AS stem,
       IF(tag IS NULL, NULL, format('catalog/infra/{0}/tags_{0}_{1}m', snapshot_year, res_m)) AS collection_id,
       coalesce(collection_id, 'catalog/infra/' || snapshot_year)
           || '/' || regexp_replace(stem, '[^A-Za-z0-9_-]', '_', 'g') AS asset_id
FROM request_grids JOIN rasters USING (snapshot_year)
WHERE tag IS NULL OR NOT merged_only
