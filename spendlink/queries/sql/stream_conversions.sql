-- uses: monthly_rows
SELECT merchant_domain, min(txn_date) OVER (PARTITION BY merchant_domain) AS first_transaction_date,
       txn_date AS first_managed_date, (txn_date - first_transaction_date)::INT AS days_to_convert, company_name, account_owner
FROM monthly_rows
WHERE merchant_domain IS NOT NULL AND txn_date IS NOT NULL
QUALIFY managed AND row_number() OVER (PARTITION BY merchant_domain, managed ORDER BY txn_date, company_name) = 1
