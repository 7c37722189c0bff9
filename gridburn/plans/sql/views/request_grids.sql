-- Valid requests with their defaults filled in and their bounds snapped outward.
WITH filled AS (
    SELECT request_id, snapshot_year, coalesce(r.res, g.res) AS res,
           coalesce(xmin, west) AS xmin, coalesce(ymin, -north) AS ymin,
           coalesce(xmax, -west) AS xmax, coalesce(ymax, north) AS ymax,
           coalesce(tile_deg, 60) AS tile_deg, coalesce(merged_only, false) AS merged_only,
           west AS x0, -north AS y0
    FROM standard_grid g, run_requests r
), valid AS MATERIALIZED (
    SELECT *, floor((xmin - x0) / res) AS i0, ceil((xmax - x0) / res) AS i1,
           floor((ymin - y0) / res) AS j0, ceil((ymax - y0) / res) AS j1
    FROM filled
    WHERE snapshot_year IS NOT NULL AND res > 0 AND xmin < xmax AND ymin < ymax AND tile_deg / res > 0.5
      AND isfinite(res) AND isfinite(xmin) AND isfinite(ymin) AND isfinite(xmax) AND isfinite(ymax)
)
SELECT *, x0 + i0 * res AS west, y0 + j0 * res AS south, x0 + i1 * res AS east, y0 + j1 * res AS north,
       (i1 - i0)::BIGINT AS width, (j1 - j0)::BIGINT AS height,
       round_even(tile_deg / res, 0)::BIGINT AS tile_side,
       round_even(res * 111320 / 10, 0)::BIGINT * 10 AS res_m
FROM valid
