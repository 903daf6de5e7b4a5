WITH rules(rule, statement, total_label, first_label, second_label) AS (
    VALUES ('balance', 'zcfzb', '资产总额', '负债总额', '权益总额'),
        ('gross', 'lrb', '营业额', '销售成本', '毛利'),
        ('profit', 'lrb', '除税前溢利', '税项', '净利润'),
        ('cash', 'xjllb', '期末现金', '期初现金', '现金变动总额')
), lines AS (
    SELECT * FROM ${upsert_current_facts} WHERE metric_group = metric_name
)
SELECT stock_code, period_end, rule, t.value AS total, a.value + b.value AS terms_sum, total - terms_sum AS gap
FROM lines t
    JOIN lines a USING (statement, stock_code, period_end)
    JOIN lines b USING (statement, stock_code, period_end)
    JOIN rules USING (statement)
WHERE t.metric_name = total_label AND a.metric_name = first_label AND b.metric_name = second_label
    AND t.currency IS NOT DISTINCT FROM a.currency AND t.currency IS NOT DISTINCT FROM b.currency
    AND abs(gap) > 0.01 * (abs(t.value) + abs(a.value) + abs(b.value))
