-- Window profile of the stand-in staff table built from customers.
WITH s AS (
  SELECT DISTINCT customer_id AS employee_id, (customer_id % 10)::INTEGER AS department_id,
         ((try_cast(trim(customer_zipcode) AS BIGINT) % 40) * 500 + 2000)::BIGINT AS salary
  FROM shop_customers
)
SELECT employee_id, department_id, salary,
  sum(salary) OVER d::BIGINT AS dept_total,
  min(salary) OVER d AS dept_min, max(salary) OVER d AS dept_max,
  avg(salary) OVER d AS dept_avg,
  100.0 * salary / sum(salary) OVER d AS salary_pct,
  lead(salary, 1) OVER w AS next_salary, lead(salary, 2) OVER w AS next2_salary,
  lag(salary, 1) OVER w AS prev_salary,
  first_value(salary) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_salary,
  last_value(salary) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_salary,
  rank() OVER r::INTEGER AS salary_rank, dense_rank() OVER r::INTEGER AS salary_dense_rank,
  row_number() OVER w::INTEGER AS row_num
FROM s
WINDOW d AS (PARTITION BY department_id),
       r AS (PARTITION BY department_id ORDER BY salary DESC),
       w AS (PARTITION BY department_id ORDER BY salary DESC, employee_id ASC)
