SELECT table_id, CAST(generate_subscripts(grid, 1) - 1 AS INTEGER) AS row_idx, unnest(grid) AS cells
FROM (SELECT table_id, header_rows[1:2] || body_rows AS grid FROM wide_statements)
