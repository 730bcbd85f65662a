-- uses: judged_pairs
SELECT market, merchant_name, company_name, crm_id, score
FROM market_pairs JOIN judged_pairs USING (merchant_name, company_name)
QUALIFY row_number() OVER (PARTITION BY market, merchant_name ORDER BY score DESC, company_name) = 1 AND score >= 90 AND rule IS NOT NULL
