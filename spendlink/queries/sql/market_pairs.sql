-- uses: clean_accounts
SELECT n.market, merchant_name, company_name, id AS crm_id
FROM (SELECT DISTINCT upper(market) AS market, merchant_name FROM merchant_transactions WHERE merchant_name IS NOT NULL) n
JOIN clean_accounts a ON upper(a.market) = n.market AND a.id IS NOT NULL
