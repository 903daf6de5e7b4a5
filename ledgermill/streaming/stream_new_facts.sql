SELECT DISTINCT statement, period_raw, fiscal_year_end, raw_value, metric_group, metric_name, stock_code, currency,
    period_end, value
FROM ${typed_facts}
