SELECT d.employee_id, s.first_name, s.last_name, d.age, s.occupation
FROM employee_salary s LEFT JOIN employee_demographics d ON d.employee_id = s.employee_id
