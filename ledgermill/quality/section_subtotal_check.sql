SELECT statement, stock_code, period_end, metric_group,
    count(*) FILTER (NOT is_subtotal) AS n_lines, sum(value) FILTER (is_subtotal) AS subtotal,
    sum(value) FILTER (NOT is_subtotal) AS lines_sum, subtotal - lines_sum AS gap
FROM (SELECT *, metric_name = metric_group || '合计' AS is_subtotal FROM ${upsert_current_facts})
GROUP BY statement, stock_code, period_end, metric_group
HAVING count(value) = count(*) AND count(DISTINCT [currency]) = 1 AND abs(gap) > 0.01 * sum(abs(value))
