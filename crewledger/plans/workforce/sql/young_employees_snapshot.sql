SELECT employee_id AS id, first_name || ' ' || last_name AS name, age
FROM employee_demographics
WHERE age < 38
