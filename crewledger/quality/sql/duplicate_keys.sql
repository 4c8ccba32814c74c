SELECT table_name, column_name, value AS key_value, count(*) AS occurrences
FROM (${raw_cells}) JOIN (${raw_columns}) USING (table_name, column_name)
WHERE position = 1 OR (table_name = 'succession_plan' AND column_name = 'employee_id')
GROUP BY ALL HAVING count(value) > 1
