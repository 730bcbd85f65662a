-- uses: enrich_transactions
WITH traded AS (
    SELECT company_name, account_owner, date_trunc('month', txn_date)::DATE AS transaction_month, coalesce(sum(spend), 0) AS spend
    FROM enrich_transactions
    WHERE ownership_status = 'Managed' AND txn_date <= DATE '2025-12-31'
    GROUP BY ALL),
earlier AS (SELECT * REPLACE ((transaction_month + INTERVAL 1 MONTH)::DATE AS transaction_month) FROM traded),
firsts AS (SELECT company_name, account_owner, min(transaction_month) AS first_month FROM traded GROUP BY ALL),
moves AS (
    SELECT f.account_owner, transaction_month, coalesce(e.spend, 0) AS opening, coalesce(t.spend, 0) AS closing, closing - opening AS change,
           CASE WHEN transaction_month = first_month THEN 'new' WHEN e.spend IS NULL THEN 'returned'
                WHEN t.spend IS NULL THEN 'lapsed' WHEN change > 0 THEN 'growth' ELSE 'decline' END AS movement
    FROM traded t FULL JOIN earlier e USING (company_name, transaction_month) JOIN firsts f USING (company_name)
    WHERE transaction_month <= DATE '2025-12-31')
SELECT account_owner, transaction_month, sum(opening)::BIGINT AS opening_spend,
       sum(if(movement = 'new', change, 0))::BIGINT AS new_spend,
       sum(if(movement = 'returned', change, 0))::BIGINT AS returned_spend,
       sum(if(movement = 'growth', change, 0))::BIGINT AS growth_spend,
       sum(if(movement = 'decline', change, 0))::BIGINT AS decline_spend,
       sum(if(movement = 'lapsed', change, 0))::BIGINT AS lapsed_spend,
       sum(closing)::BIGINT AS closing_spend
FROM moves
GROUP BY ALL
