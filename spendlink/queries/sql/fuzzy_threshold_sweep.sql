-- uses: judged_reviews
SELECT score_threshold::INT AS score_threshold, jaccard_percent::INT AS jaccard_percent, count(is_match) AS accepted,
       count(*) FILTER (is_match) AS true_positives, true_positives / nullif(accepted, 0) AS match_precision,
       true_positives / (SELECT nullif(count(*), 0) FROM match_reviews WHERE is_match) AS match_recall
FROM (SELECT * FROM range(70, 101, 5) scores(score_threshold), range(40, 81, 10) percents(jaccard_percent))
LEFT JOIN judged_reviews ON score >= score_threshold AND both_named AND (jaccard >= jaccard_percent / 100 OR spelling_rule IS NOT NULL)
GROUP BY 1, 2
