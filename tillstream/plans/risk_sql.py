"""DuckDB reference queries for the risk jobs."""

from tillstream.plans.common_sql import VALID_PAYMENTS, total

DOUBLE_CHARGES_SQL = f"""
SELECT transaction_id, lag(transaction_id) OVER charge AS previous_id, customer_id, merchant_id, amount,
       epoch_us(transaction_time) - lag(epoch_us(transaction_time)) OVER charge AS gap_micros
FROM {VALID_PAYMENTS} WHERE customer_id IS NOT NULL AND merchant_id IS NOT NULL AND transaction_time IS NOT NULL
WINDOW charge AS (PARTITION BY customer_id, merchant_id, amount, currency ORDER BY transaction_time, transaction_id)
QUALIFY gap_micros <= 60000000
"""

UNUSUAL_AMOUNTS_SQL = f"""
SELECT p.transaction_id, p.customer_id, p.amount, count(*) AS history_count, {total("h.amount")} AS history_amount
FROM {VALID_PAYMENTS} p
JOIN {VALID_PAYMENTS} h ON h.customer_id = p.customer_id AND h.currency IS NOT DISTINCT FROM p.currency
 AND h.transaction_time < p.transaction_time AND h.transaction_time >= p.transaction_time - INTERVAL 2160 HOUR
GROUP BY 1, 2, 3 HAVING count(*) >= 5 AND p.amount::DECIMAL(25,2) * count(*) > 5 * sum(h.amount)
"""

FRAUD_RINGS_SQL = """
WITH RECURSIVE fraud AS (
    SELECT customer_id, merchant_id FROM source_transactions JOIN fraud_labels USING (transaction_id)
    WHERE is_fraud = 1 AND customer_id IS NOT NULL AND merchant_id IS NOT NULL),
neighbours AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM fraud a JOIN fraud b USING (merchant_id)),
reachable(a, b) AS (SELECT * FROM neighbours UNION SELECT r.a, n.b FROM reachable r JOIN neighbours n ON n.a = r.b),
placed AS (
    SELECT * FROM fraud
    JOIN (SELECT a AS customer_id, min(b) AS ring_id FROM reachable GROUP BY a) USING (customer_id)),
rings AS (
    SELECT ring_id, count(DISTINCT customer_id) AS ring_customers, count(DISTINCT merchant_id) AS ring_merchants,
           count(*) AS ring_payments
    FROM placed GROUP BY ring_id)
SELECT * FROM (
    SELECT 'customer' AS member_type, customer_id AS member_id, ring_id FROM placed
    UNION SELECT 'merchant', merchant_id, ring_id FROM placed)
JOIN rings USING (ring_id)
"""

FRAUD_RISK_SPREAD_SQL = f"""
WITH RECURSIVE taken AS (
    SELECT * FROM {VALID_PAYMENTS} LEFT JOIN fraud_labels USING (transaction_id)
    WHERE customer_id IS NOT NULL AND merchant_id IS NOT NULL),
arcs(member_type, member_id, to_type, to_id, is_fraud) AS (
    SELECT 'customer', customer_id, 'merchant', merchant_id, coalesce(is_fraud = 1, false) FROM taken
    UNION ALL SELECT 'merchant', merchant_id, 'customer', customer_id, false FROM taken),
members AS (
    SELECT member_type, member_id, count(*) AS weight, bool_or(is_fraud) AS is_flagged,
           if(bool_or(is_fraud), 1 / count_if(bool_or(is_fraud)) OVER (), 0)::DOUBLE AS base
    FROM arcs GROUP BY 1, 2),
scores(step, member_type, member_id, weight, is_flagged, risk) AS (
    SELECT 0, * FROM members
    UNION ALL
    SELECT s.step + 1, m.member_type, m.member_id, m.weight, m.is_flagged, 0.15 * m.base + 0.85 * sum(s.risk / s.weight)
    FROM scores s JOIN arcs a USING (member_type, member_id)
    JOIN members m ON m.member_type = a.to_type AND m.member_id = a.to_id
    WHERE s.step < 10 GROUP BY s.step, m.member_type, m.member_id, m.weight, m.is_flagged, m.base)
SELECT member_type, member_id, is_flagged, risk FROM scores WHERE step = 10
"""
