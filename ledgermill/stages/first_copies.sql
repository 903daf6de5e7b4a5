SELECT source_file, min(row_no) AS row_no
FROM raw_facts
GROUP BY source_file, period_raw, fiscal_year_end, raw_value, metric_group, metric_name, stock_code, currency
