SELECT DISTINCT source_file, row_no, stock_code, stock_name
FROM ${typed_facts} JOIN ${normalize_stock_master} USING (stock_code)
