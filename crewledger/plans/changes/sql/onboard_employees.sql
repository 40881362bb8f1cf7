WITH submissions AS (
    SELECT *, lower(first_name) || '.' || lower(last_name) || '@city.example' AS address
    FROM employee_intake ANTI JOIN employee_demographics USING (employee_id)
), accepted AS (
    SELECT DISTINCT ON (employee_id) *
    FROM submissions
    WHERE (employee_id IS NULL OR length(first_name) > 50 OR length(last_name) > 50
        OR length(gender) > 10 OR length(address) > 100
        OR birth_date IS NOT NULL AND NOT (
            regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND birth_date NOT LIKE '0000%' AND try_cast(birth_date AS DATE) IS NOT NULL)
    ) IS NOT TRUE
    ORDER BY intake_id
)
SELECT *, NULL::VARCHAR AS email_address FROM employee_demographics
UNION ALL
SELECT employee_id, first_name, last_name, age, gender, birth_date::DATE, address FROM accepted
