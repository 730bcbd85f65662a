-- uses: enrich_transactions
SELECT *,
       if(account_owner IS NULL, 'Unmanaged', 'Managed') AS ownership_status,
       (DATE '2025-12-31' - last_transaction_date)::INT AS days_since_last_transaction,
       if(days_since_last_transaction <= 30, 'Active', if(days_since_last_transaction <= 90, 'At Risk', 'Churned')) AS merchant_status
FROM (SELECT merchant_domain, merchant_name, max(merchant_category) AS merchant_category,
             min(txn_date) AS first_transaction_date, max(txn_date) AS last_transaction_date,
             sum(spend)::BIGINT AS total_lifetime_spend, count(*) AS total_transactions, max(account_owner) AS account_owner
      FROM enrich_transactions
      WHERE merchant_domain IS NOT NULL
      GROUP BY ALL)
