SELECT *, min(intake_id) OVER (PARTITION BY email_address) AS first_intake_id
FROM (
    SELECT DISTINCT intake_id, employee_id,
        lower(first_name) || '.' || lower(last_name) || '@city.example' AS email_address
    FROM employee_intake
)
WHERE email_address IS NOT NULL
QUALIFY intake_id > first_intake_id
