-- uses: owner_performance
WITH owners AS (
    SELECT account_owner,
           (sum(total_spend) FILTER (ownership_status = 'Managed'))::BIGINT AS managed_spend,
           if(count(avg_tenure_months_managed) > 0, sum(total_spend), NULL)::BIGINT AS scatter_spend,
           if(count(avg_tenure_months_managed) > 0, sum(total_acv_managed), NULL)::BIGINT AS scatter_acv,
           if(count(avg_acv_managed) > 0, avg(avg_tenure_months_managed), NULL) AS avg_tenure_months
    FROM owner_performance
    GROUP BY account_owner
    HAVING bool_or(ownership_status = 'Managed'))
SELECT account_owner, managed_spend, (row_number() OVER (ORDER BY managed_spend DESC, account_owner))::INT AS spend_position,
       scatter_spend, scatter_acv, avg_tenure_months,
       (row_number() OVER (ORDER BY round(avg_tenure_months, 6) DESC, account_owner))::INT AS tenure_position
FROM owners
