SELECT proxy,
    CASE WHEN bool_or(status = 200) THEN 'ok' WHEN max(attempt_no) = 2 THEN 'exhausted'
        ELSE 'pending' END AS outcome,
    min(attempt_no) FILTER (status = 200) AS first_success, count(*) AS n_attempts
FROM proxy_probes
WHERE attempt_no IN (1, 2)
GROUP BY proxy
