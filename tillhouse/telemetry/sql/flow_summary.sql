-- uses: flow_summaries_by_scope
SELECT * EXCLUDE (scope) FROM flow_summaries_by_scope WHERE scope = 'all'
