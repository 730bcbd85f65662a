-- uses: ownership_penetration
SELECT *, EXISTS (SELECT 1 FROM merchant_transactions
                  WHERE loaded_at >= TIMESTAMP '2025-12-01'
                    AND date_trunc('month', txn_date)::DATE IS NOT DISTINCT FROM transaction_month) AS refreshed
FROM ownership_penetration
