WITH names AS (
    SELECT stock_code, stock_name FROM ${normalize_stock_master}
    QUALIFY list_pos = min(list_pos) OVER (PARTITION BY stock_code)
)
SELECT statement, stock_code, period_end, metric_group, metric_name, stock_name, currency, raw_value, value
FROM ${upsert_current_facts} JOIN names USING (stock_code)
QUALIFY period_end = max(period_end) FILTER (statement = 'lrb') OVER (PARTITION BY stock_code)
