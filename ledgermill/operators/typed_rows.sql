-- Every raw fact, stray files included, with the typed reading of its printed columns.
WITH parts AS (
    SELECT *,
        regexp_replace(stock_code, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS stripped,
        regexp_replace(raw_value, '[^\x{4E00}-\x{9FFF}]', '', 'g') AS unit,
        regexp_replace(raw_value, '[\x{4E00}-\x{9FFF}]', '', 'g') AS rest,
        regexp_replace(rest, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS number,
        CAST(try_strptime('20' || regexp_extract(period_raw, '^\d\d-\d\d?-\d\d?$'), '%Y-%m-%d') AS DATE)
            AS period_end,
        TRY_CAST(regexp_extract(fiscal_year_end, '^\s*(\+?\d+)\s*(-|$)', 1) AS INTEGER) AS fiscal_month
    FROM raw_facts
)
SELECT * EXCLUDE (stock_code, stripped, rest, number),
    split_part(source_file, '_', 1) AS statement,
    stock_code AS raw_code,
    CASE WHEN regexp_full_match(stripped, '[0-9]{1,5}') THEN lpad(stripped, 5, '0') ELSE stripped END AS stock_code,
    CAST(make_timestamp(epoch_us(written_at)) AS DATE) AS written_on,
    CAST(month(period_end) AS INTEGER) AS period_month,
    CASE WHEN month(period_end) = fiscal_month THEN 1 ELSE 0 END AS is_annual,
    CASE WHEN regexp_full_match(number, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(TRY_CAST(number AS DOUBLE))
        THEN TRY_CAST(number AS DOUBLE) END AS unscaled,
    unscaled * CASE unit WHEN '万' THEN 1e4 WHEN '亿' THEN 1e8 WHEN '万亿' THEN 1e12 ELSE 1e0 END AS value
FROM parts
