-- uses: rerank_pairs
SELECT market, merchant_name, company_name, crm_id, hybrid_score
FROM rerank_pairs JOIN market_pairs USING (market, merchant_name, company_name) JOIN judged_pairs USING (merchant_name, company_name)
WHERE round(hybrid_score, 6) >= 0.85 AND rule IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY market, merchant_name ORDER BY hybrid_rank) = 1
