-- uses: clean_names
WITH offered AS (
    SELECT company_name AS raw_name, 1 AS run FROM raw_crm_accounts
    UNION ALL SELECT merchant_name, if(loaded_at < TIMESTAMP '2025-07-01', 1, 2) FROM merchant_transactions),
firsts AS (SELECT clean_name, min(run) AS encoded_run FROM offered JOIN clean_names USING (raw_name) GROUP BY ALL)
SELECT 'v1' AS encoder, * FROM firsts
UNION ALL SELECT 'v2', clean_name, 3 FROM firsts
