SELECT stock_code,
    count(DISTINCT source_file) FILTER (statement = 'zyzb') AS zyzb,
    count(DISTINCT source_file) FILTER (statement = 'zcfzb') AS zcfzb,
    count(DISTINCT source_file) FILTER (statement = 'lrb') AS lrb,
    count(DISTINCT source_file) FILTER (statement = 'xjllb') AS xjllb,
    count(DISTINCT source_file) AS n_entries
FROM ${typed_facts}
WHERE stock_code IS NOT NULL
GROUP BY stock_code
