SELECT employee_id, d.first_name, d.last_name, d.age, s.occupation
FROM employee_salary s JOIN employee_demographics d USING (employee_id)
