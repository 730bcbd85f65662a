-- uses: account_trade
SELECT account_owner, count(*) AS accounts, count(*) FILTER (transaction_rows > 0) AS trading_accounts,
       sum(acv)::BIGINT AS total_acv, sum(spend)::BIGINT AS managed_spend, managed_spend / nullif(total_acv, 0) AS spend_multiplier
FROM account_trade
GROUP BY account_owner
