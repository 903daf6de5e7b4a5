WITH attempts AS (
    SELECT * FROM ${unique_attempts} WHERE proxy IS NOT NULL
), errors AS (
    SELECT proxy, split_part(error, chr(10), 1) AS top_error
    FROM attempts WHERE error IS NOT NULL GROUP BY proxy, top_error
    QUALIFY row_number() OVER (PARTITION BY proxy ORDER BY count(*) DESC, top_error) = 1
)
SELECT proxy, count(*) AS n_attempts, count(DISTINCT run_id) AS n_runs,
    avg(CAST(is_ok AS INTEGER)) AS success_rate, median(latency) FILTER (is_ok) AS median_latency,
    top_error,
    proxy IN (SELECT proxy FROM proxy_probes WHERE status = 200 AND attempt_no IN (1, 2)) AS passed_probe
FROM attempts LEFT JOIN errors USING (proxy)
GROUP BY proxy, top_error
