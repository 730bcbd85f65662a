-- uses: executive_dashboard
SELECT unmanaged_opportunity FROM executive_dashboard
