SELECT statement, stock_code, period_end, metric_group, metric_name, fiscal_month, is_annual,
    currency, raw_value, value, written_at, source_file, row_no
FROM ${keyed_facts}
QUALIFY row_number() OVER (
    PARTITION BY statement, stock_code, period_end, metric_group, metric_name
    ORDER BY written_at DESC, source_file DESC, row_no DESC
) = 1
