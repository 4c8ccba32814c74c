SELECT employee_id,
       least(0.95, 0.05 + if(perf_tier > 2, 0.15 * (perf_tier - 2), 0) + if(is_critical_role, 0.2, 0)
                   + if(successor_readiness_count = 0, 0.2, 0))::DOUBLE AS probability
FROM employees LEFT JOIN (${current_plans}) USING (employee_id)
WHERE exit_type = 'term_voluntary'
