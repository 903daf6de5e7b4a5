WITH flows AS ${year_to_date_flows}
SELECT f.statement, f.stock_code, f.period_end, f.metric_group, f.metric_name, f.is_annual, f.currency,
    f.value, if(f.is_annual = 1, f.value, f.value + a.value - p.value) AS trailing_value
FROM flows f
    LEFT JOIN flows p ON (p.statement, p.stock_code, p.metric_group, p.metric_name)
            = (f.statement, f.stock_code, f.metric_group, f.metric_name)
        AND p.currency IS NOT DISTINCT FROM f.currency AND p.fiscal_month = f.fiscal_month
        AND p.period_end = f.period_end - INTERVAL 1 YEAR AND day(p.period_end) = day(f.period_end)
    LEFT JOIN flows a ON (a.statement, a.stock_code, a.metric_group, a.metric_name)
            = (f.statement, f.stock_code, f.metric_group, f.metric_name)
        AND a.currency IS NOT DISTINCT FROM f.currency AND a.fiscal_month = f.fiscal_month
        AND a.is_annual = 1 AND a.period_end > p.period_end AND a.period_end < f.period_end
QUALIFY row_number() OVER (PARTITION BY f.source_file, f.row_no ORDER BY a.period_end DESC) = 1
