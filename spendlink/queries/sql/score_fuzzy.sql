-- uses: judged_reviews
SELECT review_id, score FROM judged_reviews
