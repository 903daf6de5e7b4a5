SELECT statement, is_annual, count(*) AS n_rows FROM ${typed_facts} GROUP BY ALL
