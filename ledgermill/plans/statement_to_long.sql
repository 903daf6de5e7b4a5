WITH tables AS (
    SELECT *, statement IN ('lrb', 'xjllb') AS has_title,
        (header_rows[1:2] || body_rows)[CASE WHEN has_title THEN 2 ELSE 1 END:] AS grid
    FROM wide_statements
    WHERE statement IN ('zyzb', 'zcfzb', 'lrb', 'xjllb') AND len(header_rows) > 0
), dated AS (
    SELECT * FROM tables
    WHERE grid[1][1] = CASE WHEN has_title THEN '报表截止日' ELSE '截止日期' END
        AND len(list_filter(grid, lambda cells: cells[1] IS NULL)) = 0
), below AS (
    SELECT *, cells[1] AS label, coalesce(cells[1] = cells[2], false) AS is_heading
    FROM (SELECT table_id, statement, unnest(grid) AS cells, generate_subscripts(grid, 1) AS pos FROM dated)
    WHERE pos > 1
), sectioned AS (
    SELECT *, max(pos) FILTER (is_heading) OVER so_far AS heading_pos,
        arg_max(label, pos) FILTER (is_heading) OVER so_far AS heading
    FROM below WINDOW so_far AS (PARTITION BY table_id ORDER BY pos)
), prefixed AS (
    SELECT *,
        bool_or(label = heading OR contains(label, '总额'))
            OVER (PARTITION BY table_id, heading_pos ORDER BY pos) AS is_closed,
        CASE WHEN heading IS NULL OR is_closed THEN label ELSE heading || '_' || label END AS path
    FROM sectioned WHERE NOT is_heading
), year_ends AS (
    SELECT table_id, min(pos) AS year_end_pos, arg_min(cells, pos) AS year_end_cells
    FROM prefixed WHERE path = '年结日' AND statement <> 'zyzb' GROUP BY table_id
), metrics AS (
    SELECT table_id, path, cells, year_end_cells,
        CAST(row_number() OVER (PARTITION BY table_id ORDER BY pos) - 1 AS INTEGER) AS line_idx
    FROM prefixed LEFT JOIN year_ends USING (table_id)
    WHERE statement = 'zyzb' OR pos <> year_end_pos
), periods AS (
    SELECT table_id, statement, stock_code, currency,
        unnest(grid[1]) AS period_raw, generate_subscripts(grid[1], 1) AS col
    FROM dated
)
SELECT table_id, line_idx, CAST(col - 2 AS INTEGER) AS period_idx, statement, period_raw,
    year_end_cells[col] AS fiscal_year_end, cells[col] AS raw_value,
    split_part(path, '_', 1) AS metric_group, substr(path, strpos(path, '_') + 1) AS metric_name,
    stock_code, currency
FROM metrics JOIN periods USING (table_id)
WHERE col > 1
