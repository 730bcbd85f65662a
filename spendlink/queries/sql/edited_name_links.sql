-- uses: upsert_accounts clean_names unit_name_vectors
WITH pairs AS (
    SELECT n.market, merchant_name, company_name, id AS crm_id, m.clean_name AS a, c.clean_name AS b,
           list_distinct(regexp_extract_all(a, '[^ ]+')) AS a_words, list_distinct(regexp_extract_all(b, '[^ ]+')) AS b_words
    FROM (SELECT DISTINCT upper(market) AS market, merchant_name FROM merchant_transactions) n
    JOIN upsert_accounts account ON upper(account.market) = n.market AND account.id IS NOT NULL
    JOIN clean_names m ON m.raw_name = merchant_name
    JOIN clean_names c ON c.raw_name = company_name),
scored AS MATERIALIZED (
    SELECT *, spelling_score(merchant_name, company_name) AS score, spelling_score(a, b) AS clean_score FROM pairs),
judged AS (
    SELECT *, a <> '' AND b <> '' AND (
               len(list_intersect(a_words, b_words)) / len(list_distinct(a_words || b_words)) >= 0.6
               OR clean_score >= 95
               OR len(a_words) > 1 AND len(b_words) > 1 AND (a_words @> b_words OR b_words @> a_words) AND clean_score >= 88
               OR (starts_with(a, b) OR starts_with(b, a)) AND clean_score >= 90) AS is_valid
    FROM scored),
by_spelling AS (
    SELECT market, merchant_name, crm_id FROM judged
    QUALIFY row_number() OVER (PARTITION BY market, merchant_name ORDER BY score DESC, company_name) = 1 AND score >= 90 AND is_valid),
neighbors AS (
    SELECT *, row_number() OVER (PARTITION BY market, merchant_name ORDER BY cosine DESC, company_name) AS neighbor_rank,
           round(0.35 * (20 * cosine - 10) + 0.65 * score / 100, 6) AS hybrid_score
    FROM (SELECT judged.*, round(list_dot_product(m.unit_vector, c.unit_vector), 6) AS cosine
          FROM judged
          JOIN unit_name_vectors m ON m.raw_name = merchant_name
          JOIN unit_name_vectors c ON c.raw_name = company_name)),
by_vector AS (
    SELECT market, merchant_name, crm_id FROM neighbors
    WHERE neighbor_rank <= 10 AND hybrid_score >= 0.85 AND is_valid
    QUALIFY row_number() OVER (PARTITION BY market, merchant_name ORDER BY hybrid_score DESC, neighbor_rank) = 1)
SELECT * FROM by_spelling
UNION ALL SELECT * FROM by_vector ANTI JOIN by_spelling USING (market, merchant_name)
