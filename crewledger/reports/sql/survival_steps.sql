-- Expects the relation "spells(grp, tenure_months, exited)".
SELECT *, product(1 - exits / at_risk) OVER (PARTITION BY grp ORDER BY tenure_months) AS survival
FROM (
    SELECT grp, tenure_months,
           (SELECT count(*) FROM spells o WHERE o.grp = s.grp AND o.tenure_months >= s.tenure_months) AS at_risk,
           count(*) AS exits
    FROM spells s WHERE exited GROUP BY grp, tenure_months
)
