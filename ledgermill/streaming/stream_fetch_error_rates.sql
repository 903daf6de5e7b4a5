SELECT to_timestamp(floor(epoch(started_at) / 3600) * 3600) AS window_start, proxy,
    count(*) AS n_attempts, count(*) FILTER (NOT is_ok) AS n_failed,
    count(*) FILTER (status IN (403, 429)) AS n_blocked,
    n_failed / n_attempts AS failure_rate, avg(latency) AS mean_latency
FROM ${unique_attempts}
GROUP BY window_start, proxy
