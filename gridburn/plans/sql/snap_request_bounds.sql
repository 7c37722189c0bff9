SELECT request_id, g.res IS NOT NULL AS is_valid,
       round(west, 9) AS xmin, round(south, 9) AS ymin, round(east, 9) AS xmax, round(north, 9) AS ymax,
       width, height, res_m
FROM run_requests LEFT JOIN request_grids g USING (request_id)
