WITH names AS (
    SELECT merchant_name AS raw_name FROM merchant_transactions
    UNION SELECT company_name FROM raw_crm_accounts
    UNION SELECT company_name FROM crm_account_changes
    UNION SELECT unnest([merchant_name, company_name]) FROM match_reviews),
spaced AS (SELECT raw_name, trim(regexp_replace(lower(raw_name), '[\t-\r\x1c-\x1f\x85\pZ]', ' ', 'g'), ' ') AS text FROM names),
unnumbered AS (SELECT raw_name, regexp_replace(translate(text, '_-#', '   '), ' \p{Nd}{4,}$', '') AS text FROM spaced),
bare AS (
    SELECT raw_name,
           regexp_replace(text, ' (co|corp|enterprises|gmbh|group|holdings|inc|industries|llc|llp|lp|ltd|pllc|services|solutions|systems|technology|ventures)$', '') AS text
    FROM unnumbered)
SELECT raw_name, trim(regexp_replace(regexp_replace(text, '[^\pL\pN ]', '', 'g'), ' +', ' ', 'g'), ' ') AS clean_name
FROM bare
WHERE raw_name IS NOT NULL
