WITH RECURSIVE facts AS ${upsert_current_facts}, sheets AS (
    SELECT stock_code, period_end, list_sort(list([metric_group, metric_name, raw_value])) AS sheet
    FROM facts WHERE statement = 'zcfzb' AND value IS NOT NULL
    GROUP BY stock_code, period_end HAVING count(*) >= 10
), links AS (
    SELECT DISTINCT a.stock_code AS one, b.stock_code AS other
    FROM sheets a JOIN sheets b USING (period_end, sheet)
), reachable(stock_code, reached) AS (
    SELECT DISTINCT stock_code, stock_code FROM facts
    UNION
    SELECT stock_code, other FROM reachable JOIN links ON one = reached
), issuers AS (
    SELECT stock_code, min(reached) AS issuer_code FROM reachable GROUP BY stock_code
)
SELECT *, count(*) OVER (PARTITION BY issuer_code) AS n_stocks FROM issuers
