-- uses: executive_dashboard
SELECT avg_days_to_convert FROM executive_dashboard
