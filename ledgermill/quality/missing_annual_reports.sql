WITH periods AS (
    SELECT DISTINCT stock_code, period_end FROM ${upsert_current_facts}
    WHERE statement = 'lrb' AND is_annual = 1
        AND period_end <= CAST(make_timestamp(epoch_us(written_at)) AS DATE)
), neighbours AS (
    SELECT stock_code, period_end AS previous_period_end,
        lead(period_end) OVER (PARTITION BY stock_code ORDER BY period_end) AS next_period_end
    FROM periods
)
SELECT stock_code,
    CAST(unnest(range(year(previous_period_end) + 1, year(next_period_end))) AS INTEGER) AS missing_year,
    previous_period_end, next_period_end
FROM neighbours
