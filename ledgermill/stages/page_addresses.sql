SELECT DISTINCT stock_code, 'https://reports.example/statements?code=' || stock_code AS url
FROM ${normalize_stock_master}
WHERE stock_code IS NOT NULL
