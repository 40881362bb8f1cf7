SELECT * REPLACE (CASE WHEN salary BETWEEN 1 AND 500 THEN salary * 2080 ELSE salary END AS salary)
FROM employee_salary
