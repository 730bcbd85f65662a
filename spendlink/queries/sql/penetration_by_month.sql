-- uses: ownership_penetration
SELECT month(transaction_month)::INT AS month_of_year, avg(managed_penetration_rate) AS avg_penetration_rate,
       if(sum(total_spend) > 0, coalesce(sum(managed_spend), 0) / sum(total_spend), 0) AS weighted_rate
FROM ownership_penetration
GROUP BY ALL
