SELECT DISTINCT * EXCLUDE (loaded_at) FROM merchant_transactions
