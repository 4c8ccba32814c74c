SELECT *,
       CASE WHEN NOT is_critical_role OR successor_readiness_count <> 0 THEN false
            WHEN is_critical_role AND successor_readiness_count = 0 THEN true
       END AS is_succession_risk
FROM succession_plan
