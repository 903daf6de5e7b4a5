SELECT run_id, stock_code,
    CASE WHEN bool_or(is_ok) THEN 'ok' WHEN bool_or(attempt_no = pool_size) THEN 'exhausted'
        ELSE 'pending' END AS outcome,
    count(*) AS n_attempts, count(DISTINCT proxy) AS n_proxies,
    list(error ORDER BY attempt_no, attempt_id)[-1] AS last_error
FROM ${unique_attempts}
WHERE stock_code IS NOT NULL AND attempt_no <= pool_size
GROUP BY run_id, stock_code
