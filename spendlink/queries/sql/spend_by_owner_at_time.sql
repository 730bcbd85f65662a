-- uses: monthly_rows
SELECT transaction_month,
       CASE WHEN c.change_id IS NULL THEN t.account_owner WHEN c.change_type <> 'delete' THEN c.account_owner END AS account_owner,
       count(*) AS transaction_rows, sum(spend)::BIGINT AS managed_spend
FROM monthly_rows t
LEFT JOIN LATERAL (SELECT * FROM crm_account_changes e
                   WHERE e.company_name = t.company_name AND e.changed_at::DATE <= t.txn_date
                   ORDER BY changed_at DESC, change_id DESC
                   LIMIT 1) c ON true
WHERE managed
GROUP BY 1, 2
