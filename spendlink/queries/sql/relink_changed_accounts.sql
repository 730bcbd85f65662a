-- uses: clean_names upsert_accounts
WITH links AS (
    SELECT state, upper(a.market) AS market, m.raw_name AS merchant_name, company_name, id
    FROM (SELECT 'old' AS state, * FROM clean_accounts UNION ALL SELECT 'new', * FROM upsert_accounts) a
    JOIN clean_names c ON c.raw_name = a.company_name
    JOIN clean_names m ON m.clean_name = c.clean_name AND m.clean_name <> ''
    QUALIFY row_number() OVER (PARTITION BY state, upper(a.market), m.raw_name ORDER BY company_name <> m.raw_name, company_name) = 1)
SELECT market, merchant_name, o.company_name AS old_company, o.id AS old_crm_id, n.company_name AS new_company, n.id AS new_crm_id,
       if(o.id IS NULL, 'gained', if(n.id IS NULL, 'lost', 'moved')) AS link_change, transaction_rows, total_spend
FROM (SELECT upper(market) AS market, merchant_name, count(*) AS transaction_rows, sum(spend)::BIGINT AS total_spend
      FROM merchant_transactions
      GROUP BY 1, 2)
LEFT JOIN (SELECT * FROM links WHERE state = 'old') o USING (market, merchant_name)
LEFT JOIN (SELECT * FROM links WHERE state = 'new') n USING (market, merchant_name)
WHERE o.company_name IS DISTINCT FROM n.company_name OR o.id IS DISTINCT FROM n.id
