WITH latest AS (
    SELECT merchant_domain, merchant_name, month_end, month_end - max(txn_date) FILTER (txn_date <= month_end) AS quiet
    FROM merchant_transactions,
         (SELECT last_day(unnest(generate_series(DATE '2022-12-01', DATE '2025-12-01', INTERVAL 1 MONTH))) AS month_end)
    WHERE merchant_domain IS NOT NULL
    GROUP BY 1, 2, 3),
statuses AS (
    SELECT *, CASE WHEN quiet IS NULL THEN 'New' WHEN quiet <= 30 THEN 'Active' WHEN quiet <= 90 THEN 'At Risk' ELSE 'Churned' END AS to_status
    FROM latest)
SELECT month_end, from_status, to_status, count(*) AS merchants
FROM (SELECT *, lag(to_status) OVER (PARTITION BY merchant_domain, merchant_name ORDER BY month_end) AS from_status FROM statuses)
WHERE from_status IS NOT NULL AND to_status <> 'New'
GROUP BY ALL
