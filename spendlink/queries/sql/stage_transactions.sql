SELECT * EXCLUDE (market, region, loaded_at), upper(market) AS transaction_market, region AS transaction_region
FROM merchant_transactions
