WITH steps AS (
    SELECT company_name, changed_at, change_type = 'delete' AS gone, if(gone, NULL, account_owner) AS owner
    FROM crm_account_changes
    WHERE company_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY company_name, changed_at ORDER BY change_id DESC) = 1),
turns AS (
    SELECT * FROM steps
    WINDOW account AS (PARTITION BY company_name ORDER BY changed_at)
    QUALIFY gone IS DISTINCT FROM lag(gone) OVER account OR owner IS DISTINCT FROM lag(owner) OVER account)
SELECT company_name, owner AS account_owner, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY company_name ORDER BY changed_at) AS valid_to, valid_to IS NULL AS is_current
FROM turns
QUALIFY NOT gone
