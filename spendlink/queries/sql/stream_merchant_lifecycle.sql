-- uses: merchant_lifecycle
SELECT * FROM merchant_lifecycle
