SELECT upper(d.first_name || ' ' || d.last_name) AS full_name, occupation, salary
FROM employee_salary s JOIN employee_demographics d USING (employee_id)
WHERE salary > 55000 AND age > 35
    AND regexp_matches(lower(strip_accents(occupation)), 'manager|director')
ORDER BY salary DESC, full_name NULLS FIRST, occupation
LIMIT 2
