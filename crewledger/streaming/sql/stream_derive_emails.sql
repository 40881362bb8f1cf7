SELECT DISTINCT intake_id, employee_id, first_name, last_name,
    lower(first_name) || '.' || lower(last_name) || '@city.example' AS email_address
FROM employee_intake
