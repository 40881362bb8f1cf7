SELECT employee_id, birth_date, age,
    floor((20270101 - strftime(birth_date, '%Y%m%d')::INT) / 10000)::INT AS actual_age
FROM employee_demographics
WHERE age != actual_age
