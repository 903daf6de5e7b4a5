"""Domain constants: statement types, source labels, CSV headers and failure reasons."""

# Statement types, in the order they appear on a company page.
KEY_INDICATORS = "zyzb"
BALANCE_SHEET = "zcfzb"
INCOME = "lrb"
CASH_FLOW = "xjllb"
STATEMENTS = (KEY_INDICATORS, BALANCE_SHEET, INCOME, CASH_FLOW)

# These statements are cumulative (fiscal year to date), and their tables begin with a title row.
FLOW_STATEMENTS = (INCOME, CASH_FLOW)

# Labels that identify the date, total and subtotal rows of a source statement.
FLOW_DATE_LABEL = "报表截止日"
POSITION_DATE_LABEL = "截止日期"
YEAR_END_LABEL = "年结日"
GRAND_TOTAL_MARKER = "总额"
SUBTOTAL_SUFFIX = "合计"

# Main line items outside any section: column name -> (statement type, source label).
TOP_LINES = {
    "revenue": (INCOME, "营业额"),
    "cost_of_sales": (INCOME, "销售成本"),
    "gross_profit": (INCOME, "毛利"),
    "pretax_profit": (INCOME, "除税前溢利"),
    "tax": (INCOME, "税项"),
    "net_profit": (INCOME, "净利润"),
    "total_assets": (BALANCE_SHEET, "资产总额"),
    "total_liabilities": (BALANCE_SHEET, "负债总额"),
    "total_equity": (BALANCE_SHEET, "权益总额"),
    "operating_cash_flow": (CASH_FLOW, "经营现金总额"),
    "change_in_cash": (CASH_FLOW, "现金变动总额"),
    "opening_cash": (CASH_FLOW, "期初现金"),
    "closing_cash": (CASH_FLOW, "期末现金"),
}

# Column name -> CSV header. A statement file's date column uses one of the two date labels above.
STATEMENT_FILE_HEADERS = {
    "fiscal_year_end": YEAR_END_LABEL,
    "raw_value": "数值",
    "metric_group": "指标组",
    "metric_name": "指标名称",
    "stock_code": "股票代码",
    "currency": "币种",
}
STOCK_LIST_HEADERS = {"stock_code": "股份代號", "stock_name": "股份簡稱"}
CALENDAR_HEADERS = {
    "stock_code": "股票代码",
    "latest_period_end": "最新报表截止日",
    "fiscal_month": "年结月",
}
MART_HEADERS = {
    "stock_code": "股票代码",
    "stock_name": "股份簡稱",
    "period_end": "报表截止日",
    "fiscal_month": "年结月",
    "is_annual": "是否年报",
    "is_latest": "是否最新报表",
    "metric_group": "指标组",
    "metric_name": "指标名称",
    "currency": "币种",
    "raw_value": "数值",
    "value": "value",
    "order_index": "order_index",
}

# Reasons in the failure log. Only the first is retryable.
RETRIES_EXCEEDED = "Exceeded maximum retry attempts"
FUND_PAGE = "Fund page"
PAGE_NOT_FOUND = "Page not found"

# Strings treated as null in HTML cells and CSV fields.
MISSING_MARKERS = (
    "",
    "N/A",
    "n/a",
    "NA",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
