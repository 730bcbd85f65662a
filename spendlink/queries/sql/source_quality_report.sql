WITH cells AS (
    SELECT 'merchant_transactions' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM merchant_transactions) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_crm_accounts', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_crm_accounts) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*))))
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(*) FILTER (regexp_full_match(cell, '[\t-\r\x85\pZ]*')) AS blank_count, count(DISTINCT cell) AS distinct_count
FROM cells
GROUP BY ALL
