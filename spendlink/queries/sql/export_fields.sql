WITH records AS (
    SELECT feed, line_id, regexp_replace(regexp_replace(line_text, '^\x{FEFF}', ''), '\r$', '') AS record
    FROM (SELECT 'id,' AS feed, * FROM crm_export_lines UNION ALL SELECT 'txn_id,', * FROM txn_export_lines)),
cut AS (
    SELECT *, regexp_extract_all(record || ',', '("([^"]|"")*"|[^",]*),', 1) AS raw
    FROM records
    WHERE record <> '' AND NOT starts_with(record, feed))
SELECT feed, line_id, if(array_to_string(raw, ',') = record, len(raw), 0) AS field_count,
       [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '') FOR f IN raw] AS texts,
       [if(regexp_full_match(f, '-?[0-9]+(\.0)?'), try_cast(split_part(f, '.', 1) AS BIGINT), NULL) FOR f IN texts] AS numbers,
       [if(regexp_full_match(f, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}'), try_strptime(f[:-3] || '20' || f[-2:], '%m/%d/%Y')::DATE, NULL)
        FOR f IN texts] AS dates
FROM cut
