SELECT first_name, salary, sum(salary) OVER () / count(salary) OVER () AS avg_salary
FROM employee_salary
