-- uses: executive_dashboard
SELECT avg_managed_acv FROM executive_dashboard
