WITH wanted AS (
    SELECT snapshot_year, shard_file, tile_no::INT AS tile_no,
           regexp_replace(shard_file, '(_[0-9]{3})+\.csv$', '') AS layer,
           TRY_CAST(shard_file[-7:-5] AS INT) AS shard, count(*) AS row_count
    FROM shard_rows, generate_series(1, 18) tiles(tile_no)
    WHERE regexp_full_match(shard_file, '[^/]+_[0-9]{3}\.csv') GROUP BY ALL
)
SELECT * FROM wanted
ANTI JOIN (SELECT *, translate(tag, '=:/@', '____') AS layer FROM tile_pixels)
USING (snapshot_year, tile_no, layer, shard)
