SELECT first_name, last_name, age
FROM employee_demographics
WHERE left(lower(strip_accents(first_name)), 1) IN ('a', 'm')
ORDER BY age DESC NULLS LAST
