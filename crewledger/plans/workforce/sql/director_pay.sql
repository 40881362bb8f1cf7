SELECT min(occupation) AS occupation, avg(salary) AS avg_salary
FROM employee_salary
WHERE contains(lower(strip_accents(occupation)), 'director')
GROUP BY lower(strip_accents(occupation))
ORDER BY avg_salary DESC NULLS LAST
