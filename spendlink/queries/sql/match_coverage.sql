-- uses: match_transactions
SELECT *, transaction_rows / sum(transaction_rows) OVER (PARTITION BY market) AS row_share
FROM (SELECT market, coalesce(method, 'none') AS method, count(DISTINCT merchant_name) AS merchant_names,
             count(DISTINCT t.crm_id) AS accounts, count(*) AS transaction_rows, sum(spend)::BIGINT AS total_spend
      FROM match_transactions t LEFT JOIN name_links USING (market, merchant_name)
      GROUP BY 1, 2)
