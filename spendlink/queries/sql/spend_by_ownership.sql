-- uses: monthly_rows
SELECT transaction_month, merchant_category, transaction_region, ownership_status, sum(spend)::BIGINT AS total_spend
FROM monthly_rows
GROUP BY ALL
