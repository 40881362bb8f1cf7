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
)
SELECT employee_id, unnest(posts, recursive := true)
FROM (SELECT DISTINCT ON (employee_id) * FROM states ORDER BY step DESC)
