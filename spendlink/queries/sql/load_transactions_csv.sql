-- uses: export_fields
WITH judged AS (
    SELECT *, CASE WHEN field_count <> 11 THEN 'shape'
                   WHEN numbers[1] IS NULL OR (texts[9] IS NOT NULL AND numbers[9] IS NULL) THEN 'number'
                   WHEN texts[3] IS NOT NULL AND dates[3] IS NULL THEN 'date' END AS reject_reason
    FROM export_fields
    WHERE feed = 'txn_id,')
SELECT line_id, reject_reason, numbers[1] AS txn_id, texts[2] AS channel, dates[3] AS txn_date, texts[4] AS merchant_category,
       texts[5] AS merchant_subcategory, texts[6] AS merchant_name, texts[7] AS merchant_domain, texts[8] AS currency,
       numbers[9] AS spend, texts[10] AS market, texts[11] AS region
FROM judged
WHERE reject_reason IS NULL
UNION ALL BY NAME SELECT line_id, reject_reason FROM judged WHERE reject_reason IS NOT NULL
