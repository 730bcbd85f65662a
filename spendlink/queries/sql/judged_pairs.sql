-- uses: market_pairs clean_names
WITH pairs AS (
    SELECT merchant_name, company_name FROM market_pairs
    UNION SELECT merchant_name, company_name FROM match_reviews
    UNION SELECT a.company_name, b.company_name FROM clean_accounts a JOIN clean_accounts b ON upper(a.market) = upper(b.market)),
cleaned AS (
    SELECT pairs.*, coalesce(m.clean_name, '') AS a, coalesce(c.clean_name, '') AS b,
           list_distinct(regexp_extract_all(a, '[^ ]+')) AS a_words, list_distinct(regexp_extract_all(b, '[^ ]+')) AS b_words
    FROM pairs LEFT JOIN clean_names m ON m.raw_name = merchant_name LEFT JOIN clean_names c ON c.raw_name = company_name),
scored AS (
    SELECT *, spelling_score(coalesce(merchant_name, ''), coalesce(company_name, '')) AS score, spelling_score(a, b) AS clean_score,
           if(a = '' AND b = '', 1, len(list_intersect(a_words, b_words)) / len(list_distinct(a_words || b_words))) AS jaccard
    FROM cleaned)
SELECT merchant_name, company_name, score, jaccard, clean_score, a <> '' AND b <> '' AS both_named,
       CASE WHEN clean_score >= 95 THEN 2
            WHEN len(a_words) > 1 AND len(b_words) > 1 AND (a_words @> b_words OR b_words @> a_words) AND clean_score >= 88 THEN 3
            WHEN (starts_with(a, b) OR starts_with(b, a)) AND clean_score >= 90 THEN 4 END AS spelling_rule,
       if(both_named, if(jaccard >= 0.6, 1, spelling_rule), NULL) AS rule
FROM scored
