-- uses: duplicate_account_pairs
WITH RECURSIVE reach(origin, crm_id, reached) AS (
    SELECT company_name, id, company_name FROM clean_accounts WHERE id IS NOT NULL
    UNION
    SELECT origin, crm_id, if(company_a = reached, company_b, company_a)
    FROM reach JOIN duplicate_account_pairs ON reached IN (company_a, company_b))
SELECT origin AS company_name, crm_id, min(reached) AS family_name, count(*) AS family_size,
       count(DISTINCT account_owner) AS family_owners, sum(acv)::BIGINT AS family_acv
FROM reach JOIN clean_accounts a ON a.company_name = reached
GROUP BY origin, crm_id
