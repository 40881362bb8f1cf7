SELECT min(gender) AS gender, avg(salary) AS avg_salary
FROM employee_salary s JOIN employee_demographics d USING (employee_id)
GROUP BY lower(strip_accents(gender))
