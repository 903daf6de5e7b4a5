WITH facts AS ${upsert_current_facts}, last_writes AS (
    SELECT * FROM facts
    QUALIFY row_number() OVER (
        PARTITION BY statement, stock_code, metric_group, metric_name
        ORDER BY written_at DESC, source_file DESC, row_no DESC
    ) = 1
), lines AS (
    SELECT statement, stock_code, metric_group, metric_name,
        row_number() OVER (
            PARTITION BY statement, stock_code ORDER BY written_at DESC, source_file, row_no
        ) - 1 AS place
    FROM last_writes
)
SELECT statement, stock_code, metric_group, metric_name, CAST(place AS INTEGER) AS line_idx,
    list(period_end ORDER BY period_end DESC) AS periods,
    list(raw_value ORDER BY period_end DESC) AS cells,
    list(currency ORDER BY period_end DESC) AS currencies
FROM lines
    JOIN (SELECT DISTINCT statement, stock_code, period_end FROM facts) USING (statement, stock_code)
    LEFT JOIN facts USING (statement, stock_code, period_end, metric_group, metric_name)
GROUP BY statement, stock_code, metric_group, metric_name, place
