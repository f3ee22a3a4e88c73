WITH RECURSIVE judged AS (
    SELECT employee_id, reports_to,
           CASE WHEN greatest(length(last_name), length(first_name), length(job_title), length(title_of_courtesy)) > 100
                THEN 'too_long'
                WHEN reports_to NOT IN (SELECT employee_id FROM employees) THEN 'unknown_manager' END AS fault
    FROM employees
), rejected AS (
    SELECT employee_id, fault AS reason, employee_id AS cause_id FROM judged WHERE fault IS NOT NULL
    UNION ALL
    SELECT judged.employee_id, 'rejected_manager', cause_id
    FROM judged JOIN rejected ON judged.reports_to = rejected.employee_id
    WHERE fault IS NULL
)
SELECT employee_id, reports_to, reason, cause_id FROM employees LEFT JOIN rejected USING (employee_id)
