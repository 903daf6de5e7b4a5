SELECT period_raw, count(*) AS n_rows, period_end FROM ${typed_rows} GROUP BY ALL
