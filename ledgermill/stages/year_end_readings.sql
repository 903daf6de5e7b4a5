SELECT fiscal_year_end, count(*) AS n_rows, fiscal_month FROM ${typed_rows} GROUP BY ALL
