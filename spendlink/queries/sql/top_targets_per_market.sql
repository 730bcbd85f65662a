-- uses: monthly_rows
WITH recent AS (
    SELECT *, count(*) OVER (PARTITION BY transaction_market, merchant_domain, merchant_name) AS uses
    FROM monthly_rows ANTI JOIN (SELECT merchant_domain FROM monthly_rows WHERE managed) USING (merchant_domain)
    WHERE merchant_domain <> '' AND transaction_market IS NOT NULL AND year(txn_date) = 2025)
SELECT transaction_market,
       (row_number() OVER (PARTITION BY transaction_market ORDER BY sum(spend) DESC, merchant_domain))::INT AS position,
       merchant_domain, first(merchant_name ORDER BY merchant_name IS NULL, uses DESC, merchant_name) AS merchant_name,
       sum(spend)::BIGINT AS recent_spend
FROM recent
GROUP BY transaction_market, merchant_domain
HAVING recent_spend > 0
QUALIFY position <= 10
