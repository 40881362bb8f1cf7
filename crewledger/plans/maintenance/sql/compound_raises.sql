WITH RECURSIVE years AS (
    SELECT row_number() OVER () AS post, employee_id, salary, 0 AS raises, salary AS pay
    FROM employee_salary
    WHERE dept_id = 1
    UNION ALL
    SELECT post, employee_id, salary, raises + 1,
        if(round(pay * 1.05) BETWEEN 1 AND 2147483647, round(pay * 1.05), pay)::INT
    FROM years
    WHERE raises < 10
)
SELECT employee_id, salary, max(pay) FILTER (raises = 10) AS final_salary,
    min(raises) FILTER (pay > 100000) AS protected_after
FROM years
GROUP BY post, employee_id, salary
