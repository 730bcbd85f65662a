-- uses: owner_performance ownership_penetration conversion_lift
SELECT (SELECT coalesce(sum(unmanaged_spend), 0)::BIGINT FROM ownership_penetration WHERE transaction_month >= DATE '2024-12-31') AS unmanaged_opportunity,
       (SELECT sum(managed_penetration_rate) FROM ownership_penetration) AS total_penetration,
       (SELECT sum(managed_spend) / nullif(sum(total_spend), 0) FROM ownership_penetration) AS weighted_penetration,
       (SELECT sum(total_acv_managed) / nullif(sum(unique_managed_merchants), 0) FROM owner_performance) AS avg_managed_acv,
       count(DISTINCT merchant_name) FILTER (conversion_period = 'Conversion Month' AND transaction_month >= DATE '2024-12-31') AS merchants_converted,
       avg(total_monthly_spend) FILTER (months_from_conversion BETWEEN -6 AND -1) AS pre_avg_spend,
       avg(total_monthly_spend) FILTER (months_from_conversion BETWEEN 1 AND 6) AS post_avg_spend,
       (post_avg_spend - pre_avg_spend) / nullif(pre_avg_spend, 0) AS six_month_lift,
       avg(first_managed_date - first_transaction_date) AS avg_days_to_convert
FROM conversion_lift
