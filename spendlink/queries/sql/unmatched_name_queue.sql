-- uses: match_transactions
SELECT market, merchant_name, count(*) AS transaction_rows, sum(spend)::BIGINT AS total_spend, company_name AS nearest_company, cosine,
       CASE WHEN market NOT IN (SELECT upper(market) FROM clean_accounts WHERE id IS NOT NULL) THEN 'no accounts'
            WHEN company_name IS NULL THEN 'no candidates' ELSE 'rejected' END AS reason
FROM match_transactions LEFT JOIN (SELECT * FROM knn_join WHERE neighbor_rank = 1) USING (market, merchant_name)
WHERE crm_id IS NULL AND market IS NOT NULL AND merchant_name IS NOT NULL
GROUP BY market, merchant_name, company_name, cosine
