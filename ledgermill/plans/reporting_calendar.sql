SELECT DISTINCT stock_code, max(period_end) OVER (PARTITION BY stock_code) AS latest_period_end, fiscal_month
FROM ${typed_facts}
WHERE statement = 'lrb' AND stock_code IS NOT NULL
