WITH changes AS (
    SELECT * FROM ${keyed_facts}
    WINDOW writes AS (
        PARTITION BY statement, stock_code, period_end, metric_group, metric_name
        ORDER BY written_at, source_file, row_no
    )
    QUALIFY row_number() OVER writes = 1
        OR raw_value IS DISTINCT FROM lag(raw_value) OVER writes
        OR currency IS DISTINCT FROM lag(currency) OVER writes
)
SELECT statement, stock_code, period_end, metric_group, metric_name,
    CAST(row_number() OVER versions AS INTEGER) AS version_no, raw_value, currency, value,
    lag(value) OVER versions AS previous_value,
    written_at AS valid_from, lead(written_at) OVER versions AS valid_to
FROM changes
WINDOW versions AS (
    PARTITION BY statement, stock_code, period_end, metric_group, metric_name
    ORDER BY written_at, source_file, row_no
)
QUALIFY version_no > 1 OR valid_to IS NOT NULL
