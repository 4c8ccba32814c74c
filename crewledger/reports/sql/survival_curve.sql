WITH spells AS (SELECT 'all' AS grp, * FROM (${survival_durations}))
SELECT * EXCLUDE (grp) FROM (
${survival_steps})
