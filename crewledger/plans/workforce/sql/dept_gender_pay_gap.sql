WITH used AS (
    SELECT department_id, department_name, gender, salary,
        avg(salary) OVER (PARTITION BY department_id) AS dept_avg_salary
    FROM employee_salary
    JOIN employee_demographics USING (employee_id)
    JOIN parks_departments ON department_id = dept_id
    WHERE salary IS NOT NULL
)
SELECT department_id, department_name, min(gender) AS gender, count(*) AS employees,
    avg(salary) AS avg_salary, dept_avg_salary,
    avg(salary) / nullif(dept_avg_salary, 0) AS pay_ratio
FROM used
GROUP BY department_id, department_name, dept_avg_salary, lower(strip_accents(gender))
