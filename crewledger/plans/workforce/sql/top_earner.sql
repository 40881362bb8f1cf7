SELECT first_name, last_name, salary
FROM employee_salary
ORDER BY salary DESC NULLS LAST, first_name, last_name
LIMIT 1
