SELECT source_file, statement, count(*) AS n_rows FROM ${typed_facts} GROUP BY ALL
