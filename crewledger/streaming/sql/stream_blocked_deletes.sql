SELECT change_id, batch_id, changed_at, employee_id,
    count(*) AS protected_rows, max(s.salary) AS top_salary
FROM (SELECT DISTINCT * FROM salary_changes) JOIN employee_salary s USING (employee_id)
WHERE op = 'delete' AND s.salary > 100000
GROUP BY ALL
