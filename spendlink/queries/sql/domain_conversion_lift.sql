-- uses: merchant_firsts monthly_domain_spend
WITH domains AS (
    SELECT merchant_domain, min(first_transaction_date) AS first_transaction_date,
           min(first_managed_date) AS first_managed_date, max(converting_account_owner) AS converting_account_owner
    FROM merchant_firsts
    GROUP BY ALL)
SELECT merchant_domain, converting_account_owner, transaction_month, first_transaction_date, first_managed_date,
       total_monthly_spend, date_diff('month', first_managed_date, transaction_month)::INT AS months_from_conversion,
       ['Pre-Conversion', 'Conversion Month', 'Post-Conversion'][sign(months_from_conversion) + 2] AS conversion_period
FROM domains JOIN monthly_domain_spend USING (merchant_domain)
WHERE abs(months_from_conversion) <= 12
