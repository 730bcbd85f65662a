-- uses: lead_dashboard
SELECT unmanaged_lifetime_spend FROM lead_dashboard
