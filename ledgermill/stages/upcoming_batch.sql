SELECT * FROM ${remaining_stocks} ORDER BY list_pos LIMIT 200
