SELECT occupation, lower(occupation[1:10]) AS short_title FROM employee_salary
