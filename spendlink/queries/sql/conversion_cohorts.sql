-- uses: domain_conversion_lift
SELECT date_trunc('month', first_managed_date)::DATE AS cohort_month, step::INT AS months_from_conversion,
       count(DISTINCT merchant_domain) AS cohort_domains,
       count(*) FILTER (l.months_from_conversion = step) AS active_domains,
       coalesce(sum(total_monthly_spend) FILTER (l.months_from_conversion = step), 0)::BIGINT AS total_spend,
       active_domains / cohort_domains AS retention_rate
FROM domain_conversion_lift l JOIN range(13) steps(step) ON step <= date_diff('month', first_managed_date, DATE '2025-12-31')
GROUP BY 1, 2
