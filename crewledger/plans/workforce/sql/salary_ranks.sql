SELECT first_name, last_name, salary,
    row_number() OVER (ORDER BY salary DESC NULLS LAST, first_name, last_name) AS row_num,
    rank() OVER by_pay AS rank_num,
    dense_rank() OVER by_pay AS dense_rank_num
FROM employee_salary
WINDOW by_pay AS (ORDER BY salary DESC NULLS LAST)
