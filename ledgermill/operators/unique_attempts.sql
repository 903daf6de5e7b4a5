-- Each fetch attempt once, with its normal code.
SELECT * EXCLUDE (stock_code, stripped),
    CASE WHEN regexp_full_match(stripped, '[0-9]{1,5}') THEN lpad(stripped, 5, '0') ELSE stripped END AS stock_code,
    status IS NOT DISTINCT FROM 200 AS is_ok
FROM (
    SELECT DISTINCT *, regexp_replace(stock_code, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS stripped
    FROM fetch_attempts
)
