-- uses: judged_pairs
SELECT review_id, is_match, p.*
FROM match_reviews r
JOIN judged_pairs p ON p.merchant_name IS NOT DISTINCT FROM r.merchant_name AND p.company_name IS NOT DISTINCT FROM r.company_name
