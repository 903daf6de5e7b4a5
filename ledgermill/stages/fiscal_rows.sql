SELECT source_file, row_no, month_used AS fiscal_month, if(period_month = month_used, 1, 0) AS is_annual
FROM (
    SELECT f.*, if(statement = 'zyzb', c.fiscal_month, f.fiscal_month) AS month_used
    FROM ${typed_facts} f LEFT JOIN ${reporting_calendar} c ON c.stock_code = f.stock_code AND statement = 'zyzb'
)
