WITH raised AS (
    SELECT *,
        if(round(salary * 1.05) BETWEEN 1 AND 2147483647, round(salary * 1.05), salary)::INT AS pay
    FROM employee_salary
)
SELECT department_id, department_name,
    sum(salary)::BIGINT AS payroll_before, sum(pay)::BIGINT AS payroll_after,
    count(*) FILTER (salary <= 60000 AND pay > 60000) AS new_high_earners,
    count(*) FILTER (salary <= 100000 AND pay > 100000) AS newly_protected
FROM parks_departments JOIN raised ON dept_id = department_id
GROUP BY ALL
