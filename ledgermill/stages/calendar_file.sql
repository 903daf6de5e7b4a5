SELECT nullif(stock_code, '') AS stock_code, CAST(latest_period_end AS VARCHAR) AS latest_period_end,
    CAST(fiscal_month AS VARCHAR) AS fiscal_month
FROM ${reporting_calendar}
