WITH months AS (
    SELECT CAST(unnest(generate_series(DATE '2025-02-01', DATE '2026-01-01', INTERVAL 1 MONTH)) AS DATE) AS as_of
), known AS (
    SELECT * FROM ${keyed_facts} JOIN months ON written_on < as_of
    WHERE statement = 'lrb' AND metric_group = '营业额' AND metric_name = '营业额'
    QUALIFY row_number() OVER (
        PARTITION BY as_of, stock_code, period_end ORDER BY written_at DESC, source_file DESC, row_no DESC
    ) = 1
)
SELECT as_of, stock_code, period_end, currency, value AS revenue, written_at,
    CAST(as_of - period_end AS INTEGER) AS age_days
FROM known
WHERE is_annual = 1 AND value IS NOT NULL AND period_end < as_of
QUALIFY period_end = max(period_end) OVER (PARTITION BY as_of, stock_code)
