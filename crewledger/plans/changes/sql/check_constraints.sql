WITH checks AS (
    SELECT intake_id, unnest([
        (employee_id IS NULL, 'employee_id', 'required'),
        (count(employee_id) OVER (PARTITION BY employee_id) > 1
            OR employee_id IN (SELECT employee_id FROM employee_demographics),
            'employee_id', 'duplicate_key'),
        (length(first_name) > 50, 'first_name', 'too_long'),
        (length(last_name) > 50, 'last_name', 'too_long'),
        (length(gender) > 10, 'gender', 'too_long'),
        (length(email_address) > 100, 'email_address', 'too_long'),
        (birth_date IS NOT NULL AND NOT (
            regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND birth_date NOT LIKE '0000%' AND try_cast(birth_date AS DATE) IS NOT NULL),
            'birth_date', 'bad_date')
    ]) AS result
    FROM (SELECT DISTINCT * FROM employee_intake)
)
SELECT intake_id, result[2] AS column_name, result[3] AS rule FROM checks WHERE result[1]
