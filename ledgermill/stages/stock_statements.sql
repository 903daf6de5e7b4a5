SELECT DISTINCT stock_code, statement FROM ${typed_facts} WHERE stock_code IS NOT NULL
