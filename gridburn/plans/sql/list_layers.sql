SELECT snapshot_year, tag, translate(tag, '=:/@', '____') AS layer,
       list(DISTINCT shard ORDER BY shard) AS shards, list(DISTINCT tile_no ORDER BY tile_no) AS tiles,
       count(DISTINCT (tile_no, shard)) AS raster_count, count(*) AS row_count,
       (SELECT count(*) FROM placed_pixels p WHERE p.snapshot_year = t.snapshot_year AND p.tag = t.tag)
           AS placed_count
FROM tile_pixels t GROUP BY snapshot_year, tag
