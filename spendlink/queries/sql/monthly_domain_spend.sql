SELECT merchant_domain, date_trunc('month', txn_date)::DATE AS transaction_month, sum(spend)::BIGINT AS total_monthly_spend
FROM merchant_transactions
GROUP BY ALL
