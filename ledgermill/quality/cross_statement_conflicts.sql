WITH valued AS (
    SELECT * FROM ${upsert_current_facts} WHERE value IS NOT NULL
)
SELECT f.statement, stock_code, period_end, f.metric_group, metric_name,
    CASE WHEN f.currency <> i.currency THEN 'currency'
        WHEN abs(f.value - i.value) > 0.01 * (abs(f.value) + abs(i.value)) THEN 'value' END AS conflict,
    f.value, f.currency, i.value AS income_value, i.currency AS income_currency
FROM valued f JOIN valued i USING (stock_code, period_end, metric_name)
WHERE f.statement IN ('zyzb', 'xjllb') AND i.statement = 'lrb' AND i.metric_group = metric_name
    AND conflict IS NOT NULL
