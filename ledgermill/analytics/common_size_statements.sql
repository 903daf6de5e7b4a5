WITH facts AS ${upsert_current_facts}
SELECT f.statement, f.stock_code, f.period_end, f.metric_group, f.metric_name, f.value,
    b.value AS base_value, CASE WHEN b.value > 0 THEN f.value / b.value END AS base_share
FROM facts f
    LEFT JOIN facts b ON b.stock_code = f.stock_code AND b.period_end = f.period_end
        AND b.currency IS NOT DISTINCT FROM f.currency AND b.metric_group = b.metric_name
        AND b.statement = if(f.statement = 'zcfzb', 'zcfzb', 'lrb')
        AND b.metric_name = if(f.statement = 'zcfzb', '资产总额', '营业额')
WHERE f.statement <> 'zyzb' AND f.value IS NOT NULL
