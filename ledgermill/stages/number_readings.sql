SELECT raw_value, count(*) AS n_rows, unscaled FROM ${typed_rows} GROUP BY ALL
