-- uses: fuzzy_match
SELECT market, merchant_name, company_name, crm_id, score, first_run
FROM (SELECT upper(market) AS market, merchant_name, if(min(loaded_at) < TIMESTAMP '2025-07-01', 1, 2) AS first_run
      FROM merchant_transactions
      WHERE market IS NOT NULL AND merchant_name IS NOT NULL
      GROUP BY 1, 2)
LEFT JOIN fuzzy_match USING (market, merchant_name)
