WITH stored AS (
    SELECT statement, count(DISTINCT source_file) AS n_files, count(*) AS n_raw
    FROM ${typed_facts} GROUP BY statement
), cleaned AS (
    SELECT statement, count(DISTINCT (source_file, row_no)) AS n_clean, count(*) AS n_with_calendar
    FROM ${clean_facts} LEFT JOIN ${reporting_calendar} USING (stock_code) GROUP BY statement
), published AS (
    SELECT statement, count(*) AS n_mart, count(DISTINCT stock_code) AS n_stocks
    FROM ${build_report_mart} GROUP BY statement
)
SELECT statement, coalesce(n_files, 0) AS n_files, coalesce(n_raw, 0) AS n_raw,
    coalesce(n_clean, 0) AS n_clean, coalesce(n_with_calendar, 0) AS n_with_calendar,
    coalesce(n_mart, 0) AS n_mart, coalesce(n_stocks, 0) AS n_stocks
FROM (SELECT unnest(['lrb', 'zcfzb', 'xjllb', 'zyzb']) AS statement)
    LEFT JOIN stored USING (statement)
    LEFT JOIN cleaned USING (statement)
    LEFT JOIN published USING (statement)
