SELECT source_file, row_no, dense_rank() OVER (PARTITION BY source_file ORDER BY first_seen) - 1 AS order_index
FROM (
    SELECT *, min(row_no) OVER (PARTITION BY source_file, metric_group, metric_name) AS first_seen
    FROM ${typed_facts}
)
