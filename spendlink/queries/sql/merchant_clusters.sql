-- uses: distinctive_sightings
WITH RECURSIVE reach(origin, reached) AS (
    SELECT DISTINCT merchant_domain, merchant_domain FROM merchant_transactions WHERE merchant_domain <> ''
    UNION
    SELECT origin, b.merchant_domain
    FROM reach JOIN distinctive_sightings a ON a.merchant_domain = reached JOIN distinctive_sightings b USING (clean_name))
SELECT origin AS merchant_domain, min(reached) AS cluster_domain, count(DISTINCT reached) AS cluster_size,
       sum(spend)::BIGINT AS cluster_spend
FROM reach JOIN merchant_transactions t ON t.merchant_domain = reached
GROUP BY origin
