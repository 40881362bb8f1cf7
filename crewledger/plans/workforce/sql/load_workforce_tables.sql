WITH counts AS (
    SELECT 'employee_demographics' AS table_name, count(*) AS rows_read,
        count(*) FILTER (employee_id IS NULL OR uses > 1 OR length(first_name) > 50
            OR length(last_name) > 50 OR length(gender) > 10) AS rows_rejected
    FROM (SELECT *, count(*) OVER (PARTITION BY employee_id) AS uses FROM employee_demographics)
    UNION ALL
    SELECT 'employee_salary', count(*),
        count(*) FILTER (employee_id IS NULL OR first_name IS NULL OR last_name IS NULL
            OR length(first_name) > 50 OR length(last_name) > 50 OR length(occupation) > 50)
    FROM employee_salary
    UNION ALL
    SELECT 'parks_departments', count(*),
        count(*) FILTER (department_id IS NULL OR uses > 1 OR department_name IS NULL
            OR length(department_name) > 50)
    FROM (SELECT *, count(*) OVER (PARTITION BY department_id) AS uses FROM parks_departments)
)
SELECT table_name, rows_read, rows_read - rows_rejected AS rows_loaded, rows_rejected FROM counts
