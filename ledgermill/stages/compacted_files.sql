SELECT source_file, count(*) AS n_rows FROM ${compact_fact_store} GROUP BY source_file
