SELECT raw_code AS stock_code, count(*) AS n_rows, stock_code AS normal_code
FROM ${typed_rows} GROUP BY ALL
