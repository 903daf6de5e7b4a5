SELECT logged_code AS stock_code, arg_max(reason, line_no) AS reason, max(line_no) AS line_no,
    count(*) AS n_lines, count(DISTINCT reason) AS n_reasons
FROM ${failure_entries}
GROUP BY logged_code
