WITH reports AS ${annual_fundamentals}, good_years AS (
    SELECT r.*, p.revenue AS prior_revenue, strftime(r.period_end, '%m-%d') AS closing_day
    FROM reports r
    JOIN reports p ON p.stock_code = r.stock_code AND p.currency IS NOT DISTINCT FROM r.currency
        AND p.period_end = r.period_end - INTERVAL 1 YEAR AND day(p.period_end) = day(r.period_end)
    WHERE r.net_profit > 0 AND p.revenue > 0 AND r.revenue > p.revenue
), chained AS (
    SELECT *, year(period_end)
        - row_number() OVER (PARTITION BY stock_code, currency, closing_day ORDER BY period_end) AS streak
    FROM good_years
)
SELECT stock_code, min(period_end) AS first_period, max(period_end) AS last_period,
    CAST(count(*) AS INTEGER) AS n_years,
    pow(arg_max(revenue, period_end) / arg_min(prior_revenue, period_end), 1 / n_years) - 1 AS annual_growth
FROM chained
GROUP BY stock_code, currency, closing_day, streak
HAVING n_years >= 3
