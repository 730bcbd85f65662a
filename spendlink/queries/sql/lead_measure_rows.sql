-- uses: call_lists
SELECT call_list, merchant_name, merchant_category,
       unnest(['Days Since Last Transaction', 'Total Lifetime Spend']) AS measure_name,
       unnest([days_since_last_transaction, total_lifetime_spend]) AS measure_value
FROM call_lists
