WITH runs AS (
    SELECT *, lead(started_at) OVER attempts AS next_started_at, row_number() OVER attempts AS place,
        place - row_number() OVER (PARTITION BY proxy, is_ok ORDER BY started_at, attempt_id) AS run
    FROM ${unique_attempts}
    WHERE proxy IS NOT NULL
    WINDOW attempts AS (PARTITION BY proxy ORDER BY started_at, attempt_id)
)
SELECT proxy, arg_min(attempt_id, place) AS first_attempt_id, min(started_at) AS first_failed_at,
    max(started_at) AS last_failed_at, count(*) AS n_failures,
    list(next_started_at ORDER BY place)[-1] AS recovered_at
FROM runs
WHERE NOT is_ok
GROUP BY proxy, run
HAVING n_failures >= 5
