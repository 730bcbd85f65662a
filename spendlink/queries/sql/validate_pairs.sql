-- uses: judged_reviews
SELECT review_id, jaccard, clean_score, rule, rule IS NOT NULL AS is_valid FROM judged_reviews
