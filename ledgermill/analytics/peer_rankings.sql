WITH entries AS (
    SELECT statement, metric_group, metric_name, currency, CAST(year(period_end) AS INTEGER) AS report_year,
        stock_code, value
    FROM ${upsert_current_facts}
    WHERE is_annual = 1 AND value IS NOT NULL AND currency IS NOT NULL
        AND stock_code IN (SELECT stock_code FROM ${normalize_stock_master})
    QUALIFY period_end = max(period_end)
        OVER (PARTITION BY statement, metric_group, metric_name, currency, report_year, stock_code)
)
SELECT *, rank() OVER (league ORDER BY value DESC) AS value_rank, count(*) OVER league AS n_peers,
    (rank() OVER (league ORDER BY value) - 1) / n_peers AS share_below
FROM entries
WINDOW league AS (PARTITION BY statement, metric_group, metric_name, currency, report_year)
