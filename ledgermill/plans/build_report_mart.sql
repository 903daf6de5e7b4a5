WITH dated AS (
    SELECT f.* EXCLUDE (fiscal_month, is_annual), c.latest_period_end,
        CASE WHEN f.statement = 'zyzb' THEN c.fiscal_month ELSE f.fiscal_month END AS fiscal_month
    FROM ${clean_facts} f LEFT JOIN ${reporting_calendar} c ON c.stock_code = f.stock_code
), flagged AS (
    SELECT DISTINCT statement, stock_code, stock_name, period_end, fiscal_month,
        CASE WHEN period_month = fiscal_month THEN 1 ELSE 0 END AS is_annual,
        CASE WHEN period_end = latest_period_end THEN 1 ELSE 0 END AS is_latest,
        metric_group, metric_name, currency, raw_value, value, order_index, fiscal_year_end
    FROM dated JOIN ${normalize_stock_master} USING (stock_code)
)
SELECT * EXCLUDE (fiscal_year_end) FROM flagged WHERE is_annual = 1 OR is_latest = 1
