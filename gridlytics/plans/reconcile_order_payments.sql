WITH moved AS (
  SELECT order_id, coalesce(sum(amount) FILTER (WHERE kind = 'debit'), 0.0) AS debited,
         coalesce(sum(amount) FILTER (WHERE kind = 'refund'), 0.0) AS refunded
  FROM wallet_events WHERE order_id IS NOT NULL GROUP BY order_id
), books AS (
  SELECT coalesce(o.id, m.order_id) AS order_id, o.id IS NOT NULL AS known, coalesce(o.amount, 0.0) AS billed,
         coalesce(m.debited, 0.0) AS debited, coalesce(o.refund_amount, 0.0) AS refund_due, coalesce(m.refunded, 0.0) AS refunded
  FROM charge_orders o FULL JOIN moved m ON m.order_id = o.id
  WHERE o.status IS DISTINCT FROM 0
)
SELECT * FROM books WHERE abs(billed - debited) >= 0.005 OR abs(refund_due - refunded) >= 0.005
