-- uses: enrich_transactions
SELECT transaction_market, merchant_name, a.company_name, a.market AS crm_market, a.account_owner, transaction_rows, unmanaged_spend
FROM (SELECT transaction_market, merchant_name, count(*) AS transaction_rows, sum(spend)::BIGINT AS unmanaged_spend
      FROM enrich_transactions
      WHERE ownership_status = 'Unmanaged' AND transaction_market IS NOT NULL
      GROUP BY ALL)
JOIN normalize_names m ON m.raw_name = merchant_name AND m.clean_name <> ''
JOIN normalize_names c ON c.clean_name = m.clean_name
JOIN clean_accounts a ON a.company_name = c.raw_name AND a.id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_market, merchant_name ORDER BY a.company_name) = 1
