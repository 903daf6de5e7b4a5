WITH reports AS ${annual_fundamentals}
SELECT r.stock_code, r.period_end,
    CASE WHEN r.revenue > 0 THEN r.gross_profit / r.revenue END AS gross_margin,
    CASE WHEN r.revenue > 0 THEN r.net_profit / r.revenue END AS net_margin,
    CASE WHEN r.total_assets > 0 THEN r.total_liabilities / r.total_assets END AS debt_ratio,
    CASE WHEN r.total_assets > 0 THEN r.revenue / r.total_assets END AS asset_turnover,
    CASE WHEN r.net_profit > 0 THEN r.operating_cash_flow / r.net_profit END AS cash_conversion,
    CASE WHEN r.total_equity + p.total_equity > 0
        THEN r.net_profit / ((r.total_equity + p.total_equity) / 2) END AS return_on_equity
FROM reports r
    LEFT JOIN reports p ON p.stock_code = r.stock_code AND p.currency IS NOT DISTINCT FROM r.currency
        AND p.period_end = r.period_end - INTERVAL 1 YEAR AND day(p.period_end) = day(r.period_end)
