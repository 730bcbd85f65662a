-- uses: merchant_lifecycle
WITH members AS (
    SELECT 'top_unmanaged_targets' AS call_list, * FROM merchant_lifecycle WHERE merchant_name IS NOT NULL
    UNION ALL SELECT 'unmanaged_churn_risk', * FROM merchant_lifecycle WHERE merchant_status = 'At Risk'),
lines AS (
    SELECT call_list, merchant_name, merchant_category, sum(days_since_last_transaction)::BIGINT AS days_since_last_transaction,
           sum(total_lifetime_spend)::BIGINT AS total_lifetime_spend
    FROM members
    WHERE ownership_status = 'Unmanaged'
    GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY call_list ORDER BY name_spend DESC, merchant_name, merchant_category) AS position
FROM (SELECT *, (sum(total_lifetime_spend) OVER (PARTITION BY call_list, merchant_name))::BIGINT AS name_spend FROM lines)
