SELECT raw_value, count(*) AS n_rows, value FROM ${typed_rows} GROUP BY ALL
