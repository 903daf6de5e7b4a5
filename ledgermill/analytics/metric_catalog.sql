SELECT statement, metric_group, metric_name, count(*) AS n_facts, count(value) AS n_values,
    count(DISTINCT stock_code) AS n_stocks, min(period_end) AS first_period, max(period_end) AS last_period,
    min(order_index) AS min_order_index, max(order_index) AS max_order_index,
    list_sort(list_distinct(list(unit))) AS units
FROM ${clean_facts}
GROUP BY statement, metric_group, metric_name
