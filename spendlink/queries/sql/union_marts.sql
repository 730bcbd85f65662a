-- uses: owner_performance ownership_penetration merchant_lifecycle conversion_lift
SELECT 'owner_performance' AS table_name, * FROM owner_performance
UNION ALL BY NAME SELECT 'ownership_penetration' AS table_name, * FROM ownership_penetration
UNION ALL BY NAME SELECT 'merchant_lifecycle' AS table_name, * FROM merchant_lifecycle
UNION ALL BY NAME SELECT 'conversion_lift' AS table_name, * FROM conversion_lift
