-- uses: owner_performance
SELECT account_owner, sum(total_spend)::BIGINT AS total_spend, sum(total_acv_managed)::BIGINT AS total_acv
FROM owner_performance
GROUP BY account_owner
HAVING sum(avg_tenure_months_managed) IS NOT NULL
