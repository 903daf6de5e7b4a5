SELECT * FROM ${build_report_mart} ORDER BY statement, stock_code, period_end DESC, order_index
