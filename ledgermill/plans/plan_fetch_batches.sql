WITH master AS ${normalize_stock_master}, remaining AS (
    SELECT list_pos, stock_code, row_number() OVER (ORDER BY list_pos) - 1 AS i
    FROM master WHERE list_pos > (SELECT min(list_pos) FROM master WHERE stock_code = '08426')
)
SELECT list_pos, stock_code, i // 200 + 1 AS batch_no, CAST(i % 200 + 1 AS INTEGER) AS batch_pos,
    'https://reports.example/statements?code=' || stock_code AS url, count(*) OVER () AS n_remaining
FROM remaining
