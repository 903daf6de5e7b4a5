-- The log's lines that have a colon, with the code as logged and in normal form.
WITH sides AS (
    SELECT line_no, split_part(line, ':', 1) AS code, substr(line, strpos(line, ':') + 1) AS rest,
        regexp_replace(code, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS stripped,
        regexp_replace(rest, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS reason
    FROM failure_log
    WHERE contains(line, ':')
)
SELECT line_no, stripped AS logged_code, reason,
    CASE WHEN regexp_full_match(stripped, '[0-9]{1,5}') THEN lpad(stripped, 5, '0') ELSE stripped END AS stock_code
FROM sides
