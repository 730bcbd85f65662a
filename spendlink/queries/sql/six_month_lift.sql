-- uses: executive_dashboard
SELECT pre_avg_spend, post_avg_spend, six_month_lift FROM executive_dashboard
