SELECT gender, d.first_name,
    avg(salary) OVER (PARTITION BY lower(strip_accents(gender))) AS avg_salary
FROM employee_salary s JOIN employee_demographics d USING (employee_id)
