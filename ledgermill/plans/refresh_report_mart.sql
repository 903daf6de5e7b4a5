WITH older_rows AS (
    SELECT * FROM raw_facts WHERE written_at < TIMESTAMPTZ '2025-10-01 00:00:00+00'
), old_mart AS (
    WITH raw_facts AS (SELECT * FROM older_rows) SELECT * FROM ${build_report_mart}
), new_mart AS ${build_report_mart}
SELECT 'insert' AS action, * FROM (SELECT * FROM new_mart EXCEPT SELECT * FROM old_mart)
UNION ALL
SELECT 'delete' AS action, * FROM (SELECT * FROM old_mart EXCEPT SELECT * FROM new_mart)
