SELECT department_name, count(*) AS total_employees, sum(salary)::BIGINT AS total_payroll,
    count(*) FILTER (salary > 60000) AS high_earners_count
FROM parks_departments JOIN employee_salary ON dept_id = department_id
GROUP BY department_id, department_name
