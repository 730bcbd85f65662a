-- uses: enrich_transactions
WITH names AS (
    SELECT *, list_distinct(string_split(clean_name, ' ')) AS words
    FROM (SELECT DISTINCT transaction_market, clean_name
          FROM enrich_transactions JOIN normalize_names ON raw_name = merchant_name
          WHERE ownership_status = 'Unmanaged' AND clean_name <> ''))
SELECT transaction_market, a.clean_name AS name_a, b.clean_name AS name_b,
       len(list_intersect(a.words, b.words)) / len(list_distinct(a.words || b.words)) AS jaccard
FROM names a JOIN names b USING (transaction_market)
WHERE name_a < name_b AND jaccard >= 0.6
