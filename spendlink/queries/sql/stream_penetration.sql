-- uses: ownership_penetration
SELECT * FROM ownership_penetration
