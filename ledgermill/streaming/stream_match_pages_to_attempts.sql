WITH coded AS (
    SELECT page_id, fetched_at,
        regexp_replace(stock_code, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS stripped,
        CASE WHEN regexp_full_match(stripped, '[0-9]{1,5}') THEN lpad(stripped, 5, '0') ELSE stripped END AS code
    FROM statement_pages
)
SELECT page_id, code AS stock_code, count(attempt_id) OVER (PARTITION BY page_id) AS n_candidates,
    attempt_id, run_id, proxy
FROM coded LEFT JOIN ${unique_attempts} a
    ON a.stock_code = code AND epoch_us(fetched_at) - epoch_us(started_at) BETWEEN 0 AND 120000000
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY started_at DESC, attempt_id DESC) = 1
