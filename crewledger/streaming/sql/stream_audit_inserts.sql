SELECT DISTINCT change_id AS log_id, employee_id,
    'New employee salary record created' AS action_taken, changed_at AS log_date
FROM salary_changes
WHERE op = 'insert' AND COLUMNS(['employee_id', 'first_name', 'last_name']) IS NOT NULL
