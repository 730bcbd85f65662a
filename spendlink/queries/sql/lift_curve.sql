-- uses: conversion_lift
SELECT months_from_conversion, conversion_period, (sign(months_from_conversion) + 2)::INT AS period_position,
       count(*) AS mart_rows, avg(total_monthly_spend) AS avg_monthly_spend
FROM conversion_lift
WHERE months_from_conversion BETWEEN -6 AND 6
GROUP BY ALL
