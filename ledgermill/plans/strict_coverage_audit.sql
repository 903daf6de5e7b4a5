WITH listed AS (
    SELECT DISTINCT stock_code FROM ${normalize_stock_master} WHERE stock_code IS NOT NULL
), covered AS (
    SELECT stock_code, list(DISTINCT statement) AS present FROM ${typed_facts} GROUP BY stock_code
), reasons AS (
    SELECT stock_code, arg_max(reason, line_no) AS last_reason FROM ${failure_entries} GROUP BY stock_code
)
SELECT stock_code,
    list_filter(['lrb', 'xjllb', 'zcfzb', 'zyzb'], lambda t: NOT list_contains(coalesce(present, []), t))
        AS missing,
    last_reason,
    len(missing) > 0 AND coalesce(last_reason = 'Exceeded maximum retry attempts', true) AS refetch
FROM listed LEFT JOIN covered USING (stock_code) LEFT JOIN reasons USING (stock_code)
