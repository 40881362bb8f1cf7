SELECT employee_id, 'no_demographics' AS issue
FROM employee_salary ANTI JOIN employee_demographics USING (employee_id)
UNION
SELECT employee_id, 'no_salary'
FROM employee_demographics ANTI JOIN employee_salary USING (employee_id)
UNION
SELECT employee_id, 'several_salary_rows'
FROM employee_salary GROUP BY employee_id HAVING count(*) > 1
UNION
SELECT employee_id, 'unknown_department'
FROM employee_salary ANTI JOIN parks_departments ON department_id = dept_id
WHERE dept_id IS NOT NULL
UNION
SELECT employee_id, 'name_mismatch'
FROM employee_salary s JOIN employee_demographics d USING (employee_id)
WHERE lower(strip_accents(s.first_name)) IS DISTINCT FROM lower(strip_accents(d.first_name))
    OR lower(strip_accents(s.last_name)) IS DISTINCT FROM lower(strip_accents(d.last_name))
UNION
SELECT employee_id, 'not_logged'
FROM (SELECT employee_id FROM employee_salary EXCEPT ALL SELECT employee_id FROM employee_log)
UNION
SELECT employee_id, 'log_only'
FROM employee_log
ANTI JOIN employee_salary USING (employee_id)
ANTI JOIN employee_demographics USING (employee_id)
WHERE employee_id IS NOT NULL
