SELECT *, dense_rank() OVER by_pay AS rank_num
FROM employee_salary
WHERE dept_id IS NOT NULL
WINDOW by_pay AS (PARTITION BY dept_id ORDER BY salary DESC NULLS LAST)
