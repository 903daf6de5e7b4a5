SELECT raw_value, count(*) AS n_rows, unit FROM ${typed_rows} GROUP BY ALL
