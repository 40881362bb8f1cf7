SELECT min(gender) AS gender, avg(age) AS avg_age, min(age) AS min_age, max(age) AS max_age
FROM employee_demographics d
GROUP BY lower(strip_accents(d.gender))
ORDER BY lower(strip_accents(d.gender)) DESC NULLS LAST
