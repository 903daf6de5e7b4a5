WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY stock_code, period_end) AS size
    FROM (
        SELECT DISTINCT stock_code, period_end, statement, metric_name, raw_value
        FROM ${upsert_current_facts} WHERE value IS NOT NULL
    )
    QUALIFY size >= 10
)
SELECT period_end, a.stock_code AS stock_a, b.stock_code AS stock_b, count(*) AS n_shared,
    n_shared / (a.size + b.size - n_shared) AS similarity
FROM items a JOIN items b USING (period_end, statement, metric_name, raw_value)
WHERE a.stock_code < b.stock_code
GROUP BY period_end, stock_a, stock_b, a.size, b.size
HAVING similarity >= 0.8
