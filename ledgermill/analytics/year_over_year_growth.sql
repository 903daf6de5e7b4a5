WITH facts AS ${upsert_current_facts}
SELECT f.statement, f.stock_code, f.period_end, f.metric_group, f.metric_name, f.currency, f.value,
    p.value AS prior_value, (f.value - p.value) / nullif(abs(p.value), 0) AS growth
FROM facts f
    LEFT JOIN facts p ON (p.statement, p.stock_code, p.metric_group, p.metric_name)
            = (f.statement, f.stock_code, f.metric_group, f.metric_name)
        AND p.currency IS NOT DISTINCT FROM f.currency
        AND p.period_end = f.period_end - INTERVAL 1 YEAR AND day(p.period_end) = day(f.period_end)
WHERE f.value IS NOT NULL
