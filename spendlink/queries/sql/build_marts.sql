-- uses: union_marts
SELECT mart, count(table_name) AS row_count,
       sum(coalesce(total_spend, total_lifetime_spend, total_monthly_spend))::BIGINT AS spend_total,
       min(if(mart = 'merchant_lifecycle', first_transaction_date, transaction_month)) AS first_date,
       max(if(mart = 'merchant_lifecycle', last_transaction_date, transaction_month)) AS last_date
FROM (VALUES ('owner_performance'), ('ownership_penetration'), ('merchant_lifecycle'), ('conversion_lift')) marts(mart)
LEFT JOIN union_marts ON table_name = mart
GROUP BY mart
