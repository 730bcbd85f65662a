-- uses: monthly_rows
SELECT transaction_month, ownership_status, transaction_region, merchant_category, account_owner,
       sum(spend)::BIGINT AS total_spend,
       count(DISTINCT crm_id) AS unique_managed_merchants,
       count(DISTINCT merchant_name) FILTER (NOT managed) AS unique_unmanaged_merchants,
       avg(acv) AS avg_acv_managed,
       avg(tenure_months) AS avg_tenure_months_managed,
       sum(acv)::BIGINT AS total_acv_managed
FROM monthly_rows
GROUP BY ALL
