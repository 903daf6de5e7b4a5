SELECT list_pos, p.stock_code, stock_name FROM ${plan_fetch_batches} p JOIN stock_master USING (list_pos)
