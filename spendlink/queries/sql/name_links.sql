-- uses: fuzzy_match semantic_match
SELECT market, merchant_name, company_name, crm_id, 'fuzzy' AS method FROM fuzzy_match
UNION ALL
SELECT market, merchant_name, company_name, crm_id, 'semantic' FROM semantic_match ANTI JOIN fuzzy_match USING (market, merchant_name)
