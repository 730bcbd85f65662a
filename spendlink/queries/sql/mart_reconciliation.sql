-- uses: monthly_rows merchant_lifecycle
SELECT transaction_month,
       coalesce(sum(spend), 0)::BIGINT AS total_spend,
       coalesce(sum(spend) FILTER (managed), 0)::BIGINT AS managed_spend,
       coalesce(sum(spend) FILTER (managed AND t.merchant_domain IS NULL), 0)::BIGINT AS no_domain_spend,
       coalesce(sum(spend) FILTER (managed AND l.ownership_status = 'Unmanaged'), 0)::BIGINT AS ownerless_spend,
       coalesce(sum(spend) FILTER (NOT managed AND l.ownership_status = 'Managed'), 0)::BIGINT AS absorbed_spend,
       coalesce(sum(spend) FILTER (l.ownership_status = 'Managed'), 0)::BIGINT AS lifecycle_managed_spend
FROM monthly_rows t
LEFT JOIN merchant_lifecycle l ON l.merchant_domain = t.merchant_domain AND l.merchant_name IS NOT DISTINCT FROM t.merchant_name
GROUP BY transaction_month
