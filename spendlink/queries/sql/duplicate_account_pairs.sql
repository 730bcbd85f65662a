-- uses: judged_pairs
SELECT upper(a.market) AS market, a.company_name AS company_a, b.company_name AS company_b, jaccard, clean_score, rule,
       (a.account_owner <> b.account_owner) IS TRUE AS owners_differ
FROM clean_accounts a
JOIN clean_accounts b ON upper(a.market) = upper(b.market) AND a.company_name < b.company_name
JOIN judged_pairs p ON p.merchant_name = a.company_name AND p.company_name = b.company_name
WHERE rule IS NOT NULL
