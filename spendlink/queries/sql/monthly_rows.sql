-- uses: enrich_transactions
SELECT *, date_trunc('month', txn_date)::DATE AS transaction_month, ownership_status = 'Managed' AS managed
FROM enrich_transactions
