WITH entries AS (
    SELECT DISTINCT stock_code, statement, source_file FROM ${typed_facts} WHERE stock_code IS NOT NULL
), incomplete AS (
    SELECT stock_code, list(statement ORDER BY statement) AS statements, count(*) AS n_entries
    FROM entries GROUP BY stock_code HAVING count(*) < 4
), reasons AS (
    SELECT logged_code, arg_max(reason, line_no) AS last_reason FROM ${failure_entries} GROUP BY logged_code
)
SELECT incomplete.*, last_reason,
    coalesce(last_reason = 'Exceeded maximum retry attempts', true) AS refetch
FROM incomplete LEFT JOIN reasons ON logged_code = stock_code
