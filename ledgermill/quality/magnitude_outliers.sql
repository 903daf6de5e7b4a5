SELECT statement, stock_code, period_end, metric_group, metric_name, raw_value, value,
    median(abs(value)) OVER series AS typical_size, abs(value) / typical_size AS ratio
FROM ${upsert_current_facts}
WHERE value <> 0
WINDOW series AS (PARTITION BY statement, stock_code, metric_group, metric_name, currency)
QUALIFY count(*) OVER series >= 4 AND (ratio > 1000 OR ratio < 0.001)
