SELECT statement, stock_code AS 股票代码, stock_name AS 股份簡稱, period_end AS 报表截止日,
    fiscal_month AS 年结月, is_annual AS 是否年报, is_latest AS 是否最新报表, metric_group AS 指标组,
    metric_name AS 指标名称, currency AS 币种, raw_value AS 数值, value, order_index
FROM ${build_report_mart}
