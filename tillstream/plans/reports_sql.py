"""DuckDB reference queries for the exact (non-approximate) business reports."""

from tillstream.plans.common_sql import SERVED_WINDOWS, VALID_PAYMENTS, enriched, total

_DAILY_REVENUE = f"""(
    SELECT merchant_id, transaction_time::DATE AS payment_date, {total("amount")} AS revenue
    FROM {VALID_PAYMENTS} WHERE merchant_id IS NOT NULL AND transaction_time IS NOT NULL GROUP BY ALL)"""

REVENUE_ROLLUPS_SQL = f"""
SELECT grain, date_trunc(grain, window_start) AS period_start, merchant_id, count(*) AS window_count,
       {total("w.total_revenue")} AS total_revenue, sum(transaction_count)::BIGINT AS transaction_count,
       first(window_start ORDER BY w.total_revenue DESC, window_start) AS peak_minute
FROM (SELECT *, unnest(['hour', 'day', 'month']) AS grain FROM {SERVED_WINDOWS}) w GROUP BY 1, 2, 3
"""

REVENUE_CUBE_SQL = f"""
SELECT grouping(merchant_category, customer_city, payment_method)::INT AS rolled_up, merchant_category, customer_city,
       payment_method, count(*) AS transaction_count, {total("amount")} AS revenue,
       count(DISTINCT customer_id) AS customer_count
FROM {enriched(VALID_PAYMENTS)} GROUP BY CUBE (merchant_category, customer_city, payment_method) HAVING count(*) > 0
"""

TOP_MERCHANTS_DAILY_SQL = f"""
SELECT payment_date, category AS merchant_category,
       (row_number() OVER (PARTITION BY payment_date, category ORDER BY revenue DESC, merchant_id))::INT AS place,
       merchant_id, merchant_name, revenue, revenue / sum(revenue) OVER (PARTITION BY payment_date, category) AS share
FROM {_DAILY_REVENUE} LEFT JOIN merchants USING (merchant_id) QUALIFY place <= 10
"""

MERCHANT_REVENUE_TREND_SQL = f"""
SELECT d.merchant_id, d.payment_date, d.revenue,
       {total("e.revenue", "d.payment_date - e.payment_date < 7")} AS last_7_days,
       {total("e.revenue", "d.payment_date - e.payment_date BETWEEN 7 AND 13")} AS previous_7_days,
       {total("e.revenue", "e.payment_date >= date_trunc('month', d.payment_date)")} AS month_to_date
FROM {_DAILY_REVENUE} d JOIN {_DAILY_REVENUE} e ON e.merchant_id = d.merchant_id AND e.payment_date <= d.payment_date
GROUP BY 1, 2, 3
"""

MERCHANT_OUTCOME_RATES_SQL = f"""
SELECT merchant_id, date_trunc('month', transaction_time)::DATE AS month_start, currency,
       count(*) FILTER (status = 'SUCCESS' AND amount > 0) AS success_count,
       count(*) FILTER (status = 'FAILED') AS failed_count, count(*) FILTER (status = 'PENDING') AS pending_count,
       count(*) FILTER (status = 'REFUNDED') AS refunded_count,
       count(*) - success_count - failed_count - pending_count - refunded_count AS invalid_count,
       {total("amount", "status = 'SUCCESS' AND amount > 0")} AS revenue,
       {total("amount", "status = 'REFUNDED' AND amount > 0")} AS refunded_amount,
       success_count / count(*) AS success_rate
FROM source_transactions GROUP BY 1, 2, 3
"""

CUSTOMER_SPEND_PROFILE_SQL = f"""
SELECT c.customer_id, count(transaction_id) AS payment_count, {total("amount")} AS total_spent,
       count(DISTINCT merchant_id) AS merchant_count, min(transaction_time) AS first_paid_at,
       max(transaction_time) AS last_paid_at,
       (SELECT category FROM {VALID_PAYMENTS} own JOIN merchants USING (merchant_id)
        WHERE own.customer_id = c.customer_id AND category IS NOT NULL
        GROUP BY category ORDER BY sum(own.amount) DESC, category LIMIT 1) AS top_category
FROM customers c LEFT JOIN {VALID_PAYMENTS} p ON p.customer_id = c.customer_id GROUP BY c.customer_id
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH members AS (
    SELECT customer_id, date_trunc('month', created_at)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY date_trunc('month', created_at)) AS cohort_size
    FROM customers WHERE created_at IS NOT NULL)
SELECT cohort_month, date_diff('month', cohort_month, transaction_time::DATE)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, {total("amount")} AS revenue,
       active_customers / cohort_size AS retention
FROM members JOIN {VALID_PAYMENTS} USING (customer_id) WHERE transaction_time::DATE >= cohort_month GROUP BY 1, 2, 3
"""
