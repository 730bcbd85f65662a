-- uses: scored_records clean_accounts
SELECT r.company_name, count(*) AS raw_rows,
       count(*) FILTER (completeness - (r.company_name IS NOT NULL)::INT = 0) AS stub_rows,
       max(completeness) AS best_completeness,
       count(DISTINCT (r.region, r.market, r.account_owner, r.status, r.notes, r.account_status, r.acv, r.tenure_months, r.last_contacted))
           FILTER (completeness = best) AS tied_records,
       count(DISTINCT upper(r.market)) FILTER (upper(r.market) IS DISTINCT FROM upper(kept.market)) AS lost_markets
FROM (SELECT *, max(completeness) OVER (PARTITION BY company_name) AS best FROM scored_records) r
JOIN clean_accounts kept ON kept.company_name IS NOT DISTINCT FROM r.company_name
GROUP BY r.company_name
