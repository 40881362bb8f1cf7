WITH deletes AS (
    SELECT batch_id, employee_id FROM salary_changes WHERE op = 'delete'
), refused AS (
    SELECT batch_id FROM deletes JOIN employee_salary USING (employee_id) WHERE salary > 100000
), allowed AS (
    SELECT employee_id FROM deletes ANTI JOIN refused USING (batch_id)
)
SELECT * FROM employee_salary ANTI JOIN allowed USING (employee_id)
