SELECT first_name, last_name, salary
FROM employee_salary
QUALIFY salary * count(salary) OVER () > sum(salary) OVER ()
