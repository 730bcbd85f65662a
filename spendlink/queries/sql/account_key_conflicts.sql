-- uses: clean_accounts
SELECT key_kind, key_value, count(DISTINCT company_name) AS companies, min(company_name) AS first_company,
       max(company_name) AS last_company
FROM (SELECT 'source' AS key_kind, id::VARCHAR AS key_value, company_name FROM raw_crm_accounts
      UNION ALL SELECT 'hashed', id, company_name FROM clean_accounts)
WHERE company_name IS NOT NULL
GROUP BY ALL
HAVING companies >= 2 OR key_value IS NULL
