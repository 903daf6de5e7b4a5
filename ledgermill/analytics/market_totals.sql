WITH companies AS (
    SELECT *, CAST(year(period_end) AS INTEGER) AS report_year
    FROM ${annual_fundamentals} WHERE revenue > 0
    QUALIFY period_end = max(period_end) OVER (PARTITION BY stock_code, report_year)
)
SELECT report_year, currency, count(*) AS n_stocks, sum(revenue) AS total_revenue,
    median(revenue) AS median_revenue, sum(net_profit) AS total_net_profit,
    count(*) FILTER (net_profit < 0) AS n_losses,
    list_sum(list(revenue ORDER BY revenue DESC)[1:10]) / total_revenue AS top_ten_share
FROM companies
GROUP BY report_year, currency
