SELECT line_no, logged_code AS stock_code, reason FROM ${failure_entries}
