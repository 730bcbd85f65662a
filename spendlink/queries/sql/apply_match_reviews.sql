-- uses: name_links clean_accounts
WITH accounts AS (SELECT upper(market) AS market, company_name, id AS crm_id FROM clean_accounts),
verdicts AS (
    SELECT * FROM (SELECT * REPLACE (upper(market) AS market) FROM match_reviews WHERE is_match IS NOT NULL)
    SEMI JOIN accounts USING (market, company_name)
    QUALIFY row_number() OVER (PARTITION BY market, merchant_name, company_name ORDER BY reviewed_at DESC, review_id DESC) = 1),
names AS (
    SELECT upper(market) AS market, merchant_name, count(*) AS transaction_rows, sum(spend)::BIGINT AS total_spend
    FROM merchant_transactions WHERE market IS NOT NULL AND merchant_name IS NOT NULL GROUP BY 1, 2),
chosen AS (
    SELECT *, coalesce(approved, if(verdict IS FALSE, NULL, matched_company)) AS company_name
    FROM names
    LEFT JOIN (SELECT market, merchant_name, company_name AS matched_company FROM name_links) USING (market, merchant_name)
    LEFT JOIN (SELECT market, merchant_name, company_name AS matched_company, is_match AS verdict FROM verdicts)
        USING (market, merchant_name, matched_company)
    LEFT JOIN (SELECT market, merchant_name, last(company_name ORDER BY reviewed_at, review_id) AS approved
               FROM verdicts WHERE is_match GROUP BY 1, 2) USING (market, merchant_name))
SELECT market, merchant_name, matched_company, company_name, crm_id,
       CASE WHEN company_name IS NOT DISTINCT FROM matched_company THEN if(approved IS NULL, 'unchanged', 'confirmed')
            WHEN matched_company IS NULL THEN 'added' WHEN company_name IS NULL THEN 'removed' ELSE 'replaced' END AS outcome,
       transaction_rows, total_spend
FROM chosen LEFT JOIN accounts USING (market, company_name)
