SELECT source_file, row_no, fiscal_month, is_annual, is_latest
FROM ${fiscal_rows} JOIN ${latest_flags} USING (source_file, row_no)
WHERE is_annual = 1 OR is_latest = 1
