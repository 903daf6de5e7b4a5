WITH lines AS (
    SELECT * FROM ${upsert_current_facts} WHERE metric_group = metric_name
)
SELECT stock_code, period_end, r.currency, r.value AS revenue,
    max(o.value) FILTER (o.statement = 'lrb' AND o.metric_name = '毛利') AS gross_profit,
    max(o.value) FILTER (o.statement = 'lrb' AND o.metric_name = '净利润') AS net_profit,
    max(o.value) FILTER (o.statement = 'zcfzb' AND o.metric_name = '资产总额') AS total_assets,
    max(o.value) FILTER (o.statement = 'zcfzb' AND o.metric_name = '负债总额') AS total_liabilities,
    max(o.value) FILTER (o.statement = 'zcfzb' AND o.metric_name = '权益总额') AS total_equity,
    max(o.value) FILTER (o.statement = 'xjllb' AND o.metric_name = '经营现金总额') AS operating_cash_flow
FROM lines r JOIN lines o USING (stock_code, period_end)
WHERE r.statement = 'lrb' AND r.metric_name = '营业额' AND r.is_annual = 1
    AND o.currency IS NOT DISTINCT FROM r.currency
GROUP BY stock_code, period_end, r.currency, r.value
