WITH mart AS (${attrition_features})
SELECT table_name, row_count, employee_count, COLUMNS('snapshot'), COLUMNS('label'), COLUMNS('tenure'),
       COLUMNS('compa'), COLUMNS('_age'), COLUMNS('^count'), COLUMNS('successor')
FROM (
${mart_profile})
