-- uses: clean_accounts normalize_names
WITH links AS (
    SELECT m.raw_name AS merchant_name, a.*
    FROM clean_accounts a
    JOIN normalize_names c ON c.raw_name = a.company_name
    JOIN normalize_names m ON m.clean_name = c.clean_name AND m.clean_name <> ''
    QUALIFY row_number() OVER (PARTITION BY upper(a.market), m.raw_name ORDER BY a.company_name <> m.raw_name, a.company_name) = 1)
SELECT txn_id, channel, txn_date, merchant_category, merchant_subcategory, t.merchant_name, merchant_domain, currency,
       spend, upper(t.market) AS transaction_market, t.region AS transaction_region, a.id AS crm_id, company_name,
       a.region AS crm_region, a.market AS crm_market, account_owner, status AS crm_status, account_status, acv,
       tenure_months, last_contacted, if(a.id IS NULL, 'Unmanaged', 'Managed') AS ownership_status
FROM merchant_transactions t
LEFT JOIN links a ON upper(a.market) = upper(t.market) AND a.merchant_name = t.merchant_name
