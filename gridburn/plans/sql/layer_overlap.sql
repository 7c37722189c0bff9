WITH sized AS (SELECT *, count(*) OVER (PARTITION BY snapshot_year, tag) AS cells FROM tag_layers)
SELECT snapshot_year, a.tag AS tag_a, b.tag AS tag_b, count(*) AS shared_cells,
       a.cells AS cells_a, b.cells AS cells_b, count(*) / (a.cells + b.cells - count(*)) AS jaccard
FROM sized a JOIN sized b USING (snapshot_year, cell_row, cell_col)
WHERE a.tag < b.tag GROUP BY snapshot_year, a.tag, b.tag, a.cells, b.cells
