-- uses: team_dashboard
SELECT account_owner, managed_spend FROM team_dashboard
