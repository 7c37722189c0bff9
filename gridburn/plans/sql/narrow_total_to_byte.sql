SELECT snapshot_year, cell_row, cell_col, total,
       least(total, 255)::INT AS saturated, (total % 256)::INT AS wrapped, total > 255 AS overflows
FROM totals
