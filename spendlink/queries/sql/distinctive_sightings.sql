-- uses: normalize_names
SELECT * FROM (SELECT DISTINCT clean_name, merchant_domain
               FROM merchant_transactions JOIN normalize_names ON raw_name = merchant_name
               WHERE merchant_domain <> '' AND clean_name <> '')
QUALIFY count(*) OVER (PARTITION BY clean_name) <= 5
