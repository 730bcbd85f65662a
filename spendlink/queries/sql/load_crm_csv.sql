-- uses: export_fields
WITH judged AS (
    SELECT *, CASE WHEN field_count <> 14 THEN 'shape'
                   WHEN (texts[1] IS NOT NULL AND numbers[1] IS NULL) OR (texts[11] IS NOT NULL AND numbers[11] IS NULL)
                        OR (texts[13] IS NOT NULL AND try_cast(numbers[13] AS INT) IS NULL) THEN 'number'
                   WHEN texts[14] IS NOT NULL AND dates[14] IS NULL THEN 'date' END AS reject_reason
    FROM export_fields
    WHERE feed = 'id,')
SELECT line_id, reject_reason, numbers[1] AS id, texts[2] AS company_name, texts[3] AS region, texts[4] AS junk_col_1,
       texts[5] AS market, texts[6] AS account_owner, texts[7] AS status, texts[8] AS junk_col_2, texts[9] AS notes,
       texts[10] AS account_status, numbers[11] AS acv, texts[12] AS junk_col_3, try_cast(numbers[13] AS INT) AS tenure_months,
       dates[14] AS last_contacted
FROM judged
WHERE reject_reason IS NULL
UNION ALL BY NAME SELECT line_id, reject_reason FROM judged WHERE reject_reason IS NOT NULL
