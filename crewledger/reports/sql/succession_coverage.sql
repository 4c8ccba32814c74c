SELECT count(*) AS critical_roles, count(*) FILTER (successor_readiness_count >= 1) AS covered_roles,
       covered_roles / nullif(critical_roles, 0) AS coverage
FROM (${current_plans}) WHERE is_critical_role
