SELECT dept_id, count(*) AS employees, max(salary) AS max_salary
FROM employee_salary
WHERE dept_id IS NOT NULL
GROUP BY dept_id
