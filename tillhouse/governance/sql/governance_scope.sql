-- uses: user_territories
SELECT logged_in_user, coalesce(territory, 'ALL_REGIONS (ADMIN)') AS active_governance_scope FROM user_territories
