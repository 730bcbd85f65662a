-- uses: clean_names
SELECT * FROM clean_names
WHERE raw_name IN (SELECT merchant_name FROM merchant_transactions UNION SELECT company_name FROM raw_crm_accounts)
