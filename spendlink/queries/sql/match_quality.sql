-- uses: match_transactions
WITH verdicts AS (
    SELECT upper(market) AS market, merchant_name, company_name, last(is_match ORDER BY reviewed_at, review_id) AS verdict
    FROM match_reviews
    WHERE is_match IS NOT NULL AND company_name IS NOT NULL
    GROUP BY 1, 2, 3)
SELECT market,
       count(*) FILTER (predicted AND verdict) AS true_positives, count(*) FILTER (predicted AND NOT verdict) AS false_positives,
       count(*) FILTER (NOT predicted AND verdict) AS false_negatives, count(*) FILTER (NOT predicted AND NOT verdict) AS true_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS match_precision,
       true_positives / nullif(true_positives + false_negatives, 0) AS match_recall,
       (true_positives + true_negatives) / nullif(count(*), 0) AS accuracy
FROM (SELECT market, verdict, method IS NOT NULL AS predicted
      FROM verdicts SEMI JOIN match_transactions USING (market, merchant_name)
      LEFT JOIN name_links USING (market, merchant_name, company_name))
GROUP BY ROLLUP (market)
