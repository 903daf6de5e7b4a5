SELECT * FROM ${upsert_current_facts}
WHERE statement IN ('lrb', 'xjllb') AND value IS NOT NULL AND fiscal_month BETWEEN 1 AND 12
    AND metric_name NOT IN ('期初现金', '期末现金')
