SELECT date_trunc('week', changed_at AT TIME ZONE 'UTC')::DATE AS week_start,
    department_id, department_name, count(*) AS hires, sum(salary)::BIGINT AS added_payroll,
    count(*) FILTER (salary > 60000) AS high_earners_count
FROM (SELECT DISTINCT * FROM salary_changes) JOIN parks_departments ON department_id = dept_id
WHERE op = 'insert'
    AND COLUMNS(['employee_id', 'first_name', 'last_name', 'changed_at']) IS NOT NULL
GROUP BY ALL
