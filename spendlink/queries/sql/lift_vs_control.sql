-- uses: monthly_rows
WITH dated AS (
    SELECT merchant_domain, transaction_month, coalesce(spend, 0) AS spend,
           min(if(managed, transaction_month, NULL)) OVER (PARTITION BY merchant_domain) AS converted_in
    FROM monthly_rows
    WHERE merchant_domain IS NOT NULL AND txn_date IS NOT NULL),
domains AS (
    SELECT conversion_month, merchant_domain, converted_in IS NOT NULL AS treated,
           sum(spend) FILTER (date_diff('month', conversion_month, transaction_month) BETWEEN -6 AND -1) AS pre,
           coalesce(sum(spend) FILTER (date_diff('month', conversion_month, transaction_month) BETWEEN 1 AND 6), 0) AS post
    FROM (SELECT DISTINCT converted_in AS conversion_month FROM dated WHERE converted_in <= DATE '2025-06-01')
    JOIN dated ON converted_in IS NULL OR converted_in = conversion_month
    GROUP BY ALL),
cohorts AS (
    SELECT conversion_month, treated, count(*) AS domains, if(sum(pre) > 0, (sum(post) - sum(pre)) / sum(pre), NULL) AS lift
    FROM domains
    WHERE pre IS NOT NULL
    GROUP BY ALL)
SELECT t.conversion_month, t.domains AS treated_domains, coalesce(c.domains, 0) AS control_domains, t.lift AS treated_lift,
       c.lift AS control_lift, t.lift - c.lift AS net_lift
FROM cohorts t LEFT JOIN cohorts c ON c.conversion_month = t.conversion_month AND NOT c.treated
WHERE t.treated
