-- Distinct orders per month and status, one column per known status.
WITH o AS (
  SELECT DISTINCT order_id, order_status,
         CASE WHEN regexp_matches(substr(order_date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN try_cast(substr(order_date, 1, 10) AS DATE) END AS day
  FROM shop_orders
)
SELECT (year(day) * 100 + month(day))::INTEGER AS month,
  count(*) FILTER (WHERE order_status = 'COMPLETE')::BIGINT AS "COMPLETE",
  count(*) FILTER (WHERE order_status = 'CLOSED')::BIGINT AS "CLOSED",
  count(*) FILTER (WHERE order_status = 'PENDING_PAYMENT')::BIGINT AS "PENDING_PAYMENT",
  count(*) FILTER (WHERE order_status = 'PENDING')::BIGINT AS "PENDING",
  count(*) FILTER (WHERE order_status = 'PROCESSING')::BIGINT AS "PROCESSING",
  count(*) FILTER (WHERE order_status = 'ON_HOLD')::BIGINT AS "ON_HOLD",
  count(*) FILTER (WHERE order_status = 'SUSPECTED_FRAUD')::BIGINT AS "SUSPECTED_FRAUD",
  count(*) FILTER (WHERE order_status = 'CANCELED')::BIGINT AS "CANCELED",
  count(*) FILTER (WHERE order_status = 'PAYMENT_REVIEW')::BIGINT AS "PAYMENT_REVIEW",
  count(*) FILTER (WHERE order_status IS NULL OR order_status NOT IN ('COMPLETE', 'CLOSED',
      'PENDING_PAYMENT', 'PENDING', 'PROCESSING', 'ON_HOLD', 'SUSPECTED_FRAUD', 'CANCELED',
      'PAYMENT_REVIEW'))::BIGINT AS other_status
FROM o WHERE day IS NOT NULL GROUP BY 1
