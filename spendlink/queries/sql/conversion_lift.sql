-- uses: merchant_firsts monthly_domain_spend
SELECT merchant_domain, merchant_name, converting_account_owner, transaction_month, first_transaction_date,
       first_managed_date, total_monthly_spend,
       date_diff('month', first_managed_date, transaction_month)::INT AS months_from_conversion,
       ['Pre-Conversion', 'Conversion Month', 'Post-Conversion'][sign(months_from_conversion) + 2] AS conversion_period
FROM merchant_firsts JOIN monthly_domain_spend USING (merchant_domain)
WHERE abs(months_from_conversion) <= 12
