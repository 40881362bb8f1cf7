SELECT * FROM employee_salary WHERE salary > 0 OR salary IS NULL
