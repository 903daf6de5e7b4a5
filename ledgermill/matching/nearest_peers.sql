WITH profiles AS (
    SELECT stock_code,
        least(greatest(gross_margin, -1), 2) AS w, least(greatest(net_margin, -1), 2) AS x,
        least(greatest(debt_ratio, -1), 2) AS y, least(greatest(asset_turnover, -1), 2) AS z
    FROM ${financial_ratios}
    WHERE gross_margin + net_margin + debt_ratio + asset_turnover IS NOT NULL
    QUALIFY period_end = max(period_end) OVER (PARTITION BY stock_code)
), distances AS (
    SELECT a.stock_code, b.stock_code AS peer_code,
        sqrt((a.w - b.w) ** 2 + (a.x - b.x) ** 2 + (a.y - b.y) ** 2 + (a.z - b.z) ** 2) AS distance
    FROM profiles a JOIN profiles b ON a.stock_code <> b.stock_code
)
SELECT stock_code, peer_code,
    CAST(row_number() OVER (PARTITION BY stock_code ORDER BY distance, peer_code) AS INTEGER) AS peer_rank,
    distance
FROM distances
QUALIFY peer_rank <= 5
