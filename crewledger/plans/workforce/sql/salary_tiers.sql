SELECT first_name, last_name, salary,
    CASE WHEN salary < 50000 THEN 'Entry_Level'
        WHEN salary <= 70000 THEN 'Mid_Level'
        WHEN salary > 70000 THEN 'Executive' END AS salary_tier
FROM employee_salary
