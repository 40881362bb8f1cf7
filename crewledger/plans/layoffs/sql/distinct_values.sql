WITH labels (column_name, spelling) AS (
    SELECT 'industry', industry FROM layoffs
    UNION ALL SELECT 'country', country FROM layoffs
    UNION ALL SELECT 'occupation', occupation FROM employee_salary
)
SELECT column_name, min(spelling) AS label
FROM labels
GROUP BY column_name, lower(strip_accents(spelling))
