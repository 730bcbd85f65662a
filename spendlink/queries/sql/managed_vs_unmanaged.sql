-- uses: ownership_penetration
SELECT month(transaction_month)::INT AS month_of_year, sum(managed_spend)::BIGINT AS managed_spend,
       sum(unmanaged_spend)::BIGINT AS unmanaged_spend
FROM ownership_penetration
GROUP BY ALL
HAVING count(managed_spend) > 0
