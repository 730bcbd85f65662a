-- uses: scored_records
SELECT * EXCLUDE (merit)
FROM scored_records
QUALIFY merit = min(merit) OVER (PARTITION BY company_name, market)
