SELECT * FROM ${typed_facts}
WHERE stock_code IS NOT NULL AND period_end IS NOT NULL
    AND metric_group IS NOT NULL AND metric_name IS NOT NULL
