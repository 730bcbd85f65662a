-- uses: fuzzy_match
SELECT txn_id, txn_date, market, merchant_name, spend, loaded_at, crm_id, score
FROM (SELECT * REPLACE (upper(market) AS market) FROM merchant_transactions) LEFT JOIN fuzzy_match USING (market, merchant_name)
