WITH judged AS (
    SELECT *, list_filter([
        CASE WHEN statement NOT IN ('zyzb', 'zcfzb', 'lrb', 'xjllb') THEN 'unknown_type' END,
        CASE WHEN NOT regexp_full_match(coalesce(stock_code, ''), '[0-9]+') THEN 'bad_code' END,
        CASE WHEN period_end IS NULL THEN 'bad_period' END,
        CASE WHEN period_end > written_on THEN 'future_period' END,
        CASE WHEN statement IN ('zcfzb', 'lrb', 'xjllb')
            AND (fiscal_month IS NULL OR fiscal_month NOT BETWEEN 1 AND 12) THEN 'bad_year_end' END,
        CASE WHEN metric_group IS NULL OR metric_name IS NULL THEN 'no_label' END,
        CASE WHEN value IS NULL AND raw_value <> '--' AND NOT ends_with(raw_value, '%') THEN 'bad_value' END
    ], lambda reason: reason IS NOT NULL) AS reasons
    FROM ${typed_rows}
)
SELECT source_file, row_no, reasons, period_raw, fiscal_year_end, raw_value, metric_group, metric_name,
    raw_code AS stock_code, currency
FROM judged
WHERE len(reasons) > 0
