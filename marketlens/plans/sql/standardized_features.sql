, stats AS (
    SELECT avg(CAST(order_count AS DOUBLE)) AS m_o, stddev_pop(CAST(order_count AS DOUBLE)) AS s_o,
           avg(CAST(total_spent AS DOUBLE)) AS m_t, stddev_pop(CAST(total_spent AS DOUBLE)) AS s_t
    FROM customer_features
)
SELECT f.customer_id,
       CASE WHEN s.s_o = 0 OR s.s_o IS NULL THEN 0.0 ELSE (CAST(f.order_count AS DOUBLE) - s.m_o) / s.s_o END AS z_order_count,
       CASE WHEN s.s_t = 0 OR s.s_t IS NULL THEN 0.0 ELSE (CAST(f.total_spent AS DOUBLE) - s.m_t) / s.s_t END AS z_total_spent
FROM customer_features f, stats s
