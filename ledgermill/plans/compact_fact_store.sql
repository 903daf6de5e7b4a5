SELECT source_file, min(row_no) AS row_no, statement,
    period_raw, fiscal_year_end, raw_value, metric_group, metric_name, stock_code, currency
FROM ${typed_facts}
GROUP BY ALL
