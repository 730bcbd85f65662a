WITH days AS (
    SELECT merchant_domain, txn_date, count(*) AS purchases, sum(spend) AS spend,
           txn_date - lag(txn_date) OVER (PARTITION BY merchant_domain ORDER BY txn_date) AS gap
    FROM merchant_transactions
    WHERE merchant_domain IS NOT NULL AND txn_date IS NOT NULL
    GROUP BY 1, 2)
SELECT merchant_domain, min(txn_date) AS spell_start, max(txn_date) AS spell_end, sum(purchases)::BIGINT AS transaction_rows,
       sum(spend)::BIGINT AS total_spend, spell > 0 AS is_win_back
FROM (SELECT *, sum(if(gap > 90, 1, 0)) OVER (PARTITION BY merchant_domain ORDER BY txn_date) AS spell FROM days)
GROUP BY merchant_domain, spell
