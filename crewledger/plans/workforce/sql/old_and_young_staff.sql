SELECT first_name, last_name, CASE WHEN age > 40 THEN 'old' ELSE 'young' END AS age_label
FROM employee_demographics
WHERE age NOT BETWEEN 36 AND 40
