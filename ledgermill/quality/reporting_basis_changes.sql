WITH income AS (
    SELECT * FROM ${upsert_current_facts} WHERE statement = 'lrb'
), attributes AS (
    SELECT *, 'fiscal_month' AS attribute, CAST(fiscal_month AS VARCHAR) AS setting FROM income
    UNION ALL
    SELECT *, 'currency', currency FROM income
), settings AS (
    SELECT * FROM attributes WHERE setting IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY stock_code, attribute, period_end ORDER BY written_at DESC, source_file DESC, row_no DESC
    ) = 1
)
SELECT stock_code, attribute, period_end, lag(period_end) OVER periods AS previous_period_end,
    lag(setting) OVER periods AS old_value, setting AS new_value
FROM settings
WINDOW periods AS (PARTITION BY stock_code, attribute ORDER BY period_end)
QUALIFY old_value <> new_value
