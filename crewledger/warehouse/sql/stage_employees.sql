SELECT * RENAME (perf_tier AS performance_tier) FROM employees
