-- uses: ownership_penetration
SELECT merchant_category, sum(unmanaged_spend)::BIGINT AS unmanaged_spend
FROM ownership_penetration
GROUP BY ALL
HAVING count(unmanaged_spend) > 0
