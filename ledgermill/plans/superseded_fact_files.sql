SELECT source_file, f.statement, count(*) AS n_rows, count(c.statement) AS n_current,
    n_rows - count(k.statement) AS n_unkeyed, n_rows - n_current - n_unkeyed AS n_superseded,
    n_current = 0 AS can_archive
FROM ${typed_facts} f
    LEFT JOIN ${keyed_facts} k USING (source_file, row_no)
    LEFT JOIN ${upsert_current_facts} c USING (source_file, row_no)
GROUP BY source_file, f.statement
