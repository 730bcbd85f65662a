-- uses: distinctive_sightings enrich_transactions
WITH RECURSIVE seen AS (
    SELECT DISTINCT transaction_market, merchant_name, merchant_domain, company_name
    FROM enrich_transactions JOIN normalize_names ON raw_name = merchant_name
    JOIN distinctive_sightings USING (clean_name, merchant_domain)
    WHERE transaction_market IS NOT NULL),
walk(market, name, source, hops) USING KEY (market, name) AS (
    SELECT DISTINCT transaction_market, merchant_name, company_name, 0 FROM seen WHERE company_name IS NOT NULL
    UNION ALL
    SELECT w.market, b.merchant_name, min(w.source), min(w.hops) + 1
    FROM walk w
    JOIN seen a ON a.transaction_market = w.market AND a.merchant_name = w.name
    JOIN seen b USING (transaction_market, merchant_domain)
    ANTI JOIN recurring.walk known ON known.market = w.market AND known.name = b.merchant_name
    GROUP BY 1, 2)
SELECT walk.market AS transaction_market, name AS merchant_name, company_name, id AS crm_id, hops
FROM walk JOIN clean_accounts ON company_name = source
