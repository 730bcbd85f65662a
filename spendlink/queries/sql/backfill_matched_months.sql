-- uses: match_transactions edited_name_links
SELECT t.* REPLACE (if(backfilled, edited.crm_id, t.crm_id) AS crm_id)
FROM (SELECT *, date_trunc('month', txn_date)::DATE AS transaction_month, coalesce(year(txn_date) = 2025, false) AS backfilled
      FROM match_transactions) t
LEFT JOIN edited_name_links edited USING (market, merchant_name)
