-- uses: lead_dashboard
SELECT unmanaged_merchants FROM lead_dashboard
