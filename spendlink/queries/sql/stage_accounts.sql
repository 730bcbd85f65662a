-- uses: clean_accounts
SELECT * RENAME (id AS crm_id, region AS crm_region, market AS crm_market, status AS crm_status)
FROM clean_accounts
