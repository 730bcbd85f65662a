-- uses: knn_join judged_pairs
SELECT market, merchant_name, company_name, 20 * cosine - 10 AS rerank_score, score AS fuzzy_score,
       0.35 * rerank_score + 0.65 * fuzzy_score / 100 AS hybrid_score,
       (row_number() OVER (PARTITION BY market, merchant_name ORDER BY round(hybrid_score, 6) DESC, neighbor_rank))::INT AS hybrid_rank
FROM knn_join JOIN judged_pairs USING (merchant_name, company_name)
