WITH flows AS (
    SELECT *, CAST(year(period_end) + if(month(period_end) > fiscal_month, 1, 0) AS INTEGER) AS fiscal_year
    FROM ${year_to_date_flows}
)
SELECT statement, stock_code, period_end, metric_group, metric_name, fiscal_year,
    CAST(coalesce(
        date_diff('month', lag(period_end) OVER series, period_end),
        (month(period_end) - fiscal_month + 11) % 12 + 1
    ) AS INTEGER) AS n_months,
    value, value - coalesce(lag(value) OVER series, 0) AS amount
FROM flows
WINDOW series AS (
    PARTITION BY statement, stock_code, metric_group, metric_name, currency, fiscal_month, fiscal_year
    ORDER BY period_end
)
