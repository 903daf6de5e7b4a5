WITH valued AS (
    SELECT * FROM ${upsert_current_facts} WHERE value IS NOT NULL
), reports AS (
    SELECT stock_code, period_end, list_sort(list(DISTINCT statement)) AS present, count(*) AS n_values
    FROM valued GROUP BY stock_code, period_end
), income AS (
    SELECT stock_code, max(period_end) AS latest FROM valued WHERE statement = 'lrb' GROUP BY stock_code
)
SELECT stock_code, period_end, present,
    list_filter(['lrb', 'xjllb', 'zcfzb', 'zyzb'], lambda t: NOT list_contains(present, t)) AS missing,
    n_values, coalesce(period_end > latest, false) AS ahead_of_income
FROM reports LEFT JOIN income USING (stock_code)
WHERE len(present) < 4
