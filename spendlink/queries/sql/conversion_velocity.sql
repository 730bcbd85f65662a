-- uses: conversion_lift
WITH binned AS (
    SELECT merchant_name, (first_managed_date - first_transaction_date) // 30 * 30 AS bin
    FROM conversion_lift
    WHERE converting_account_owner IS NOT NULL)
SELECT bin::INT AS bin_start, count(DISTINCT merchant_name) AS merchants
FROM (SELECT unnest(generate_series(min(bin), max(bin), 30)) AS bin FROM binned) LEFT JOIN binned USING (bin)
GROUP BY ALL
