-- uses: owner_performance ownership_penetration merchant_lifecycle
SELECT 'owner_performance' AS mart,
       row_number() OVER (ORDER BY transaction_month, ownership_status, transaction_region, merchant_category, account_owner) AS position,
       transaction_month, ownership_status, transaction_region, merchant_category, account_owner,
       NULL::VARCHAR AS merchant_domain, NULL::VARCHAR AS merchant_name, total_spend AS spend
FROM owner_performance
UNION ALL BY NAME
SELECT 'ownership_penetration' AS mart,
       row_number() OVER (ORDER BY transaction_month DESC NULLS FIRST, managed_penetration_rate DESC, merchant_category, transaction_region) AS position,
       transaction_month, transaction_region, merchant_category, total_spend AS spend
FROM ownership_penetration
UNION ALL BY NAME
SELECT 'merchant_lifecycle' AS mart,
       row_number() OVER (ORDER BY total_lifetime_spend DESC NULLS FIRST, merchant_domain, merchant_name) AS position,
       ownership_status, merchant_category, account_owner, merchant_domain, merchant_name, total_lifetime_spend AS spend
FROM merchant_lifecycle
