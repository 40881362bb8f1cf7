SELECT * EXCLUDE (employee_id, dept_id) FROM employee_salary WHERE salary >= 60000
