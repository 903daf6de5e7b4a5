SELECT row_number() OVER (ORDER BY last.line_no) AS line_no, stock_code || ': ' || reason AS line
FROM ${last_failure_reason} last
