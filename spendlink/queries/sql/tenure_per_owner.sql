-- uses: owner_performance
SELECT account_owner, avg(avg_tenure_months_managed) AS avg_tenure_months
FROM owner_performance
GROUP BY account_owner
HAVING sum(avg_acv_managed) IS NOT NULL
