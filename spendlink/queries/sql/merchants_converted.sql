-- uses: executive_dashboard
SELECT merchants_converted FROM executive_dashboard
