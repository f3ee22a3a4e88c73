SELECT employee_id, last_name, first_name, title_of_courtesy,
       CAST(year(hire_date) - year(birth_date) AS INT) AS hiring_age
FROM employees
