-- uses: executive_dashboard
SELECT total_penetration FROM executive_dashboard
