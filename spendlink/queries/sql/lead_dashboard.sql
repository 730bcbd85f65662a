-- uses: call_lists
SELECT count(DISTINCT merchant_domain) AS unmanaged_merchants, sum(total_lifetime_spend)::BIGINT AS unmanaged_lifetime_spend,
       (SELECT count(*) FROM call_lists WHERE call_list = 'top_unmanaged_targets') AS target_rows,
       (SELECT count(*) FROM call_lists WHERE call_list = 'unmanaged_churn_risk') AS churn_risk_rows
FROM merchant_lifecycle
WHERE ownership_status = 'Unmanaged'
