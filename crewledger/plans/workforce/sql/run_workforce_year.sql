-- Steps through each employee's changes, carrying the list of that employee's current rows.
WITH RECURSIVE valid AS (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY change_id) AS step
    FROM (SELECT DISTINCT * FROM salary_changes)
    WHERE employee_id IS NOT NULL AND (op IN ('update', 'delete')
        OR op = 'insert' AND first_name IS NOT NULL AND last_name IS NOT NULL)
), stored AS (
    SELECT employee_id,
        list(struct_pack(first_name, last_name, occupation, salary, dept_id)) AS posts
    FROM employee_salary
    WHERE length(first_name) <= 50 AND length(last_name) <= 50
        AND (length(occupation) > 50) IS NOT TRUE
    GROUP BY employee_id
), states AS (
    SELECT employee_id, 0::BIGINT AS step, coalesce(posts, []) AS posts
    FROM stored FULL JOIN (SELECT DISTINCT employee_id FROM valid) USING (employee_id)
    UNION ALL
    SELECT c.employee_id, c.step, CASE
        WHEN op = 'insert' THEN
            list_append(posts, struct_pack(first_name, last_name, occupation, salary, dept_id))
        WHEN op = 'update' THEN [
            struct_pack(first_name := p.first_name, last_name := p.last_name,
                occupation := c.occupation, salary := if(c.salary <= 0, p.salary, c.salary),
                dept_id := c.dept_id)
            FOR p IN posts]
        WHEN list_max([p.salary FOR p IN posts]) > 100000 THEN posts
        ELSE [] END
    FROM states s JOIN valid c ON c.employee_id = s.employee_id AND c.step = s.step + 1
), staff AS (
    SELECT employee_id FROM employee_demographics
    WHERE (length(first_name) > 50 OR length(last_name) > 50 OR length(gender) > 10) IS NOT TRUE
), submissions AS (
    SELECT *, lower(first_name) || '.' || lower(last_name) || '@city.example' AS address
    FROM employee_intake ANTI JOIN staff USING (employee_id)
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
), changed AS (
    SELECT employee_id, unnest(posts, recursive := true)
    FROM (SELECT DISTINCT ON (employee_id) * FROM states ORDER BY step DESC)
), raised AS (
    SELECT employee_id, dept_id, if(dept_id = 1 AND round(salary * 1.05) BETWEEN 1 AND 2147483647,
        round(salary * 1.05), salary) AS salary
    FROM changed
)
SELECT department_id, department_name, count(*) AS total_employees,
    sum(salary)::BIGINT AS total_payroll, count(*) FILTER (salary > 60000) AS high_earners_count,
    count(accepted.employee_id) AS onboarded_posts,
    count(*) FILTER (accepted.employee_id IS NULL AND staff.employee_id IS NULL) AS unmatched_posts
FROM raised JOIN parks_departments ON dept_id = department_id AND length(department_name) <= 50
LEFT JOIN accepted ON accepted.employee_id = raised.employee_id
LEFT JOIN staff ON staff.employee_id = raised.employee_id
GROUP BY department_id, department_name
