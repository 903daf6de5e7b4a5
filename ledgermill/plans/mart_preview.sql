SELECT statement,
    CAST(row_number() OVER (
        PARTITION BY statement
        ORDER BY stock_code, period_end DESC NULLS LAST, order_index, metric_group NULLS LAST,
            metric_name NULLS LAST, raw_value NULLS LAST
    ) AS INTEGER) AS row_rank,
    stock_code, period_end, order_index, metric_group, metric_name, raw_value, value
FROM ${build_report_mart}
QUALIFY row_rank <= 5
