SELECT table_id, f.row_idx - if(statement IN ('lrb', 'xjllb'), 1, 0) AS row_idx, cells
FROM ${flattened_rows} f JOIN wide_statements USING (table_id)
WHERE f.row_idx > 0 OR statement NOT IN ('lrb', 'xjllb')
