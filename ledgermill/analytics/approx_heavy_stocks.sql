SELECT stock_code, count(*) AS approx_rows, CAST(sum(count(*)) OVER () AS BIGINT) AS n_total
FROM ${typed_rows}
WHERE stock_code IS NOT NULL
GROUP BY stock_code
QUALIFY approx_rows * 500 >= n_total
