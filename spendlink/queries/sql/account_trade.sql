-- uses: enrich_transactions
SELECT a.company_name, a.id AS crm_id, a.account_owner, a.acv, count(txn_id) AS transaction_rows,
       max(txn_date) AS last_transaction_date, sum(spend)::BIGINT AS spend
FROM clean_accounts a LEFT JOIN enrich_transactions USING (company_name)
WHERE a.id IS NOT NULL
GROUP BY ALL
