SELECT *,
       (company_name IS NOT NULL)::INT + (region IS NOT NULL)::INT + (market IS NOT NULL)::INT
       + (account_owner IS NOT NULL)::INT + (status IS NOT NULL)::INT + (notes IS NOT NULL)::INT
       + (account_status IS NOT NULL)::INT + (acv IS NOT NULL)::INT + (tenure_months IS NOT NULL)::INT
       + (last_contacted IS NOT NULL)::INT AS completeness,
       row_number() OVER (ORDER BY completeness DESC, company_name, region, market, account_owner, status, notes,
                                   account_status, acv, tenure_months, last_contacted) AS merit
FROM (SELECT left(sha256(company_name || market), 16) AS id, company_name, region, market, account_owner, status,
             notes, account_status, acv, tenure_months, last_contacted
      FROM raw_crm_accounts)
