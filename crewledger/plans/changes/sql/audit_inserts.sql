SELECT * FROM employee_log
UNION ALL
SELECT (SELECT coalesce(max(log_id), 0) FROM employee_log) + row_number() OVER (ORDER BY change_id),
    employee_id, 'New employee salary record created', TIMESTAMPTZ '2027-01-01 00:00:00+00'
FROM (SELECT DISTINCT * FROM salary_changes)
WHERE op = 'insert' AND COLUMNS(['employee_id', 'first_name', 'last_name']) IS NOT NULL
