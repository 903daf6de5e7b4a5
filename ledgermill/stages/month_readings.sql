SELECT period_raw, count(*) AS n_rows, period_month FROM ${typed_rows} GROUP BY ALL
