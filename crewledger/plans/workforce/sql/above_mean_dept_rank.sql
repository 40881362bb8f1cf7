WITH above AS (
    SELECT * FROM employee_salary QUALIFY salary * count(salary) OVER () > sum(salary) OVER ()
)
SELECT d.first_name || ' ' || d.last_name AS employee_name, dept_id, salary,
    CASE age >= 40 WHEN true THEN 'Senior' WHEN false THEN 'Junior' END AS age_group,
    dense_rank() OVER (PARTITION BY dept_id ORDER BY salary DESC) AS salary_rank
FROM above JOIN employee_demographics d USING (employee_id)
WHERE dept_id IS NOT NULL
