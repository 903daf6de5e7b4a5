SELECT list_pos, stock_code, stock_name FROM ${normalize_stock_master} ORDER BY list_pos LIMIT 5
