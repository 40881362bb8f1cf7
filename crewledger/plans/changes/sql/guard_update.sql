WITH last_update AS (
    SELECT DISTINCT ON (employee_id) * FROM salary_changes
    WHERE op = 'update'
    ORDER BY change_id DESC
), last_pay AS (
    SELECT DISTINCT ON (employee_id) * FROM salary_changes
    WHERE op = 'update' AND (salary IS NULL OR salary > 0)
    ORDER BY change_id DESC
)
SELECT s.employee_id, s.first_name, s.last_name,
    if(u.change_id IS NULL, s.occupation, u.occupation) AS occupation,
    if(p.change_id IS NULL, s.salary, p.salary) AS salary,
    if(u.change_id IS NULL, s.dept_id, u.dept_id) AS dept_id
FROM employee_salary s
LEFT JOIN last_update u ON u.employee_id = s.employee_id
LEFT JOIN last_pay p ON p.employee_id = s.employee_id
