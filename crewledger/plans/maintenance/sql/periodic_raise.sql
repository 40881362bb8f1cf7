SELECT * REPLACE (
    if(dept_id = 1 AND round(salary * 1.05) BETWEEN 1 AND 2147483647,
        round(salary * 1.05), salary)::INT
    AS salary)
FROM employee_salary
