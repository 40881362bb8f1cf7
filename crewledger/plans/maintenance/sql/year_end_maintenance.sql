SELECT 'raise' AS task, count(*) AS rows_before,
    count(*) FILTER (dept_id = 1 AND round(salary * 1.05) BETWEEN 1 AND 2147483647
        AND round(salary * 1.05) <> salary) AS rows_changed,
    count(*) AS rows_after
FROM employee_salary
UNION ALL
SELECT 'purge', count(*), count(*) FILTER (is_old), count(*) FILTER (is_old IS NOT TRUE)
FROM (SELECT last_activity < TIMESTAMPTZ '2026-12-02 00:00:00+00' AS is_old FROM active_sessions)
UNION ALL
SELECT 'lock', count(*), count(*) FILTER (fiscal_year_locked IS DISTINCT FROM 1), count(*)
FROM system_status
