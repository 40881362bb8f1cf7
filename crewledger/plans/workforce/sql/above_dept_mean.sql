SELECT first_name, last_name, salary, avg(salary) OVER department AS average_department_salary
FROM employee_salary
WHERE dept_id IS NOT NULL
WINDOW department AS (PARTITION BY dept_id)
QUALIFY salary * count(salary) OVER department > sum(salary) OVER department
