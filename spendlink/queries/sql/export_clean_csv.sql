-- uses: enrich_transactions
SELECT dataset, array_to_string([coalesce(field, '') FOR field IN fields], '|') AS record_text
FROM (SELECT 'accounts' AS dataset,
             [id, company_name, region, market, account_owner, status, notes, account_status, acv::VARCHAR,
              tenure_months::VARCHAR, strftime(last_contacted, '%-m/%-d/%y')] AS fields
      FROM clean_accounts
      UNION ALL
      SELECT 'transactions',
             [channel, strftime(txn_date, '%-m/%-d/%y'), merchant_category, merchant_subcategory, merchant_name,
              merchant_domain, currency, spend::VARCHAR, transaction_market, transaction_region, crm_id]
      FROM enrich_transactions)
