-- uses: ownership_penetration
WITH months AS (
    SELECT *, if(total_spend > 0, managed_spend / total_spend, 0) AS monthly_rate
    FROM (SELECT transaction_region, transaction_month, coalesce(sum(managed_spend), 0)::BIGINT AS managed_spend,
                 coalesce(sum(total_spend), 0)::BIGINT AS total_spend
          FROM ownership_penetration
          WHERE transaction_month IS NOT NULL
          GROUP BY ALL))
SELECT m.*, if(sum(p.total_spend) > 0, sum(p.managed_spend) / sum(p.total_spend), 0) AS trailing_rate, y.monthly_rate AS prior_year_rate
FROM months m
JOIN months p ON p.transaction_region IS NOT DISTINCT FROM m.transaction_region
             AND date_diff('month', p.transaction_month, m.transaction_month) BETWEEN 0 AND 11
LEFT JOIN months y ON y.transaction_region IS NOT DISTINCT FROM m.transaction_region
                  AND date_diff('month', y.transaction_month, m.transaction_month) = 12
GROUP BY ALL
