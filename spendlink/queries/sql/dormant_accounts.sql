-- uses: account_trade
SELECT company_name, crm_id, account_owner, acv, last_transaction_date,
       (DATE '2025-12-31' - last_transaction_date)::INT AS days_since_last_transaction, spend AS lifetime_spend,
       if(transaction_rows = 0, 'Never Traded', if(days_since_last_transaction <= 90, 'At Risk', 'Churned')) AS trading_status
FROM account_trade
WHERE (days_since_last_transaction <= 30) IS NOT TRUE
