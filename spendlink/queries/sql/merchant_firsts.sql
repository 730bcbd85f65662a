-- uses: monthly_rows
SELECT merchant_domain, merchant_name, min(txn_date) AS first_transaction_date,
       min(txn_date) FILTER (managed) AS first_managed_date, max(account_owner) AS converting_account_owner
FROM monthly_rows
WHERE merchant_domain IS NOT NULL
GROUP BY ALL
