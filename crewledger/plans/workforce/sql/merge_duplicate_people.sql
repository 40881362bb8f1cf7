WITH records AS (
    SELECT *, if(first_name IS NULL OR last_name IS NULL OR birth_date IS NULL, employee_id,
        min(employee_id) OVER (PARTITION BY birth_date, lower(strip_accents(trim(first_name, ' '))),
            lower(strip_accents(trim(last_name, ' '))))) AS kept_id,
        (SELECT count(*) FROM employee_salary t WHERE t.employee_id = d.employee_id) AS posts,
        (SELECT count(*) FROM employee_log t WHERE t.employee_id = d.employee_id) AS entries,
        (SELECT count(*) FROM active_sessions t WHERE t.employee_id = d.employee_id) AS activity
    FROM employee_demographics d
)
SELECT kept_id AS employee_id,
    first(first_name ORDER BY employee_id) AS first_name,
    first(last_name ORDER BY employee_id) AS last_name,
    any_value(age ORDER BY employee_id) AS age,
    any_value(gender ORDER BY employee_id) AS gender,
    first(birth_date) AS birth_date,
    count(*) - 1 AS merged_ids,
    sum(posts)::BIGINT AS salary_rows,
    sum(entries)::BIGINT AS log_rows,
    sum(activity)::BIGINT AS session_rows
FROM records
GROUP BY kept_id
