SELECT source_file, row_no, stock_code, latest_period_end
FROM ${typed_facts} LEFT JOIN ${latest_periods} USING (stock_code)
