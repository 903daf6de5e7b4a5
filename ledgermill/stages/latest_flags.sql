SELECT source_file, row_no, period_end, if(period_end = latest_period_end, 1, 0) AS is_latest
FROM ${typed_facts} LEFT JOIN ${latest_periods} USING (stock_code)
