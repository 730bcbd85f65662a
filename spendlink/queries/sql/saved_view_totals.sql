-- uses: merchant_lifecycle
WITH ticks AS (
    SELECT DISTINCT view_name, field_name,
           CASE WHEN field_name = 'ownership_status' AND field_value = 'Owned' THEN 'Managed'
                WHEN field_name = 'ownership_status' AND field_value = 'Unowned' THEN 'Unmanaged' ELSE field_value END AS ticked
    FROM saved_filters),
fields AS (
    SELECT view_name, field_name, merchant_domain, merchant_name, total_lifetime_spend,
           bool_or(ticked IS NOT DISTINCT FROM CASE field_name
               WHEN 'merchant_name' THEN merchant_name WHEN 'merchant_category' THEN merchant_category
               WHEN 'account_owner' THEN account_owner WHEN 'ownership_status' THEN ownership_status
               WHEN 'merchant_status' THEN merchant_status ELSE ticked END) AS passes
    FROM ticks, merchant_lifecycle
    GROUP BY ALL)
SELECT view_name, count(*) AS merchants, count(DISTINCT merchant_domain) AS domains,
       sum(total_lifetime_spend)::BIGINT AS total_lifetime_spend
FROM (SELECT view_name, merchant_domain, merchant_name, total_lifetime_spend, bool_and(passes) AS passes FROM fields GROUP BY ALL)
WHERE passes
GROUP BY view_name
HAVING count(total_lifetime_spend) > 0
