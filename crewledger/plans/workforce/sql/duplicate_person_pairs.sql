WITH people AS (
    SELECT employee_id, birth_date, lower(strip_accents(trim(first_name, ' '))) AS given,
        lower(strip_accents(trim(last_name, ' '))) AS surname
    FROM employee_demographics
)
SELECT a.employee_id, b.employee_id AS other_employee_id, birth_date
FROM people a JOIN people b USING (birth_date, given, surname)
WHERE a.employee_id < b.employee_id
