-- uses: monthly_rows
SELECT *, if(total_spend > 0, managed_spend / total_spend, 0) AS managed_penetration_rate
FROM (SELECT transaction_month, merchant_category, transaction_region,
             sum(if(managed, spend, 0))::BIGINT AS managed_spend,
             sum(if(managed, 0, spend))::BIGINT AS unmanaged_spend,
             sum(spend)::BIGINT AS total_spend
      FROM monthly_rows
      GROUP BY ALL)
