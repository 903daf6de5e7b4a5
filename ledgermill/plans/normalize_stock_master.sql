WITH normal AS (
    SELECT list_pos, stock_code AS raw_code, stock_name,
        regexp_replace(stock_code, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS stripped,
        CASE WHEN regexp_full_match(stripped, '[0-9]{1,5}') THEN lpad(stripped, 5, '0') ELSE stripped END AS code
    FROM stock_master
)
SELECT list_pos, raw_code, code AS stock_code, stock_name, code IS DISTINCT FROM raw_code AS changed
FROM normal
