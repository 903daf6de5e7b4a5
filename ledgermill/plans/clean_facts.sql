WITH survivors AS (
    SELECT *, min(row_no) OVER (PARTITION BY source_file, metric_group, metric_name) AS first_seen
    FROM ${typed_facts}
    QUALIFY row_no = min(row_no) OVER (
        PARTITION BY source_file,
            period_raw, fiscal_year_end, raw_value, metric_group, metric_name, stock_code, currency
    )
)
SELECT source_file, row_no, statement, stock_code, period_end, period_month, fiscal_year_end,
    fiscal_month, is_annual, metric_group, metric_name, currency, raw_value, unit, value,
    dense_rank() OVER (PARTITION BY source_file ORDER BY first_seen) - 1 AS order_index
FROM survivors
