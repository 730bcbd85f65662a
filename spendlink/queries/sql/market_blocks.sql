-- uses: clean_accounts
SELECT market, coalesce(t.n, 0) AS transaction_rows, coalesce(t.names, 0) AS merchant_names, coalesce(a.n, 0) AS companies,
       merchant_names * companies AS candidate_pairs, t.n IS NOT NULL AND a.n IS NOT NULL AS is_shared
FROM (SELECT upper(market) AS market, count(*) AS n, count(DISTINCT merchant_name) AS names FROM merchant_transactions GROUP BY 1) t
FULL JOIN (SELECT upper(market) AS market, count(company_name) AS n FROM clean_accounts GROUP BY 1) a USING (market)
WHERE market IS NOT NULL
