SELECT dept_id, avg(salary) AS average_salary
FROM employee_salary
GROUP BY dept_id
HAVING sum(salary) > 50000 * count(salary)
