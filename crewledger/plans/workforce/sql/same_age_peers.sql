SELECT employee_id, first_name, last_name, birth_date, age,
    count(*) OVER colleagues AS peers, min(employee_id) OVER colleagues AS first_peer_id
FROM employee_demographics
WHERE age IS NOT NULL
WINDOW colleagues AS (PARTITION BY age ORDER BY employee_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
QUALIFY peers > 0
