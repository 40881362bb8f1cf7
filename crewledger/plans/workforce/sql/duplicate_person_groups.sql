SELECT employee_id, birth_date, min(employee_id) OVER person AS first_employee_id,
    count(*) OVER person AS records
FROM employee_demographics
WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND birth_date IS NOT NULL
WINDOW person AS (PARTITION BY birth_date, lower(strip_accents(trim(first_name, ' '))),
    lower(strip_accents(trim(last_name, ' '))))
QUALIFY records > 1
