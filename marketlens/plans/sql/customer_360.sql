, scored AS (
    SELECT customer_id, last_purchase_date, frequency AS frequency, monetary, recency,
           CAST(CASE WHEN recency >= -1 AND recency < 30 THEN 1 WHEN recency >= 30 AND recency < 60 THEN 2 WHEN recency >= 60 AND recency < 90 THEN 3 WHEN recency >= 90 AND recency < 180 THEN 4 WHEN recency >= 180 AND recency < 365 THEN 5 ELSE 0 END AS INTEGER) AS r_score,
           CAST(CASE WHEN frequency >= -1 AND frequency < 1 THEN 1 WHEN frequency >= 1 AND frequency < 2 THEN 2
                     WHEN frequency >= 2 AND frequency < 3 THEN 3 WHEN frequency >= 3 AND frequency < 5 THEN 4
                     WHEN frequency >= 5 AND frequency < 30 THEN 5 ELSE 0 END AS INTEGER) AS f_score,
           CAST(CASE WHEN monetary >= -1 AND monetary < 100 THEN 1 WHEN monetary >= 100 AND monetary < 250 THEN 2
                     WHEN monetary >= 250 AND monetary < 500 THEN 3 WHEN monetary >= 500 AND monetary < 1000 THEN 4
                     WHEN monetary >= 1000 AND monetary < 10000 THEN 5 ELSE 0 END AS INTEGER) AS m_score
    FROM rfm_metrics
), totals AS (
    SELECT *, CAST(r_score + f_score + m_score AS INTEGER) AS rfm_score FROM scored
), rfm AS (
    SELECT *, CASE WHEN rfm_score >= 13 THEN 'high_value' WHEN rfm_score >= 10 THEN 'potential_high_value'
                   WHEN rfm_score >= 7 THEN 'general_value' ELSE 'low_value' END AS customer_segment
    FROM totals
)
SELECT b.customer_id, b.customer_unique_id, b.customer_city, b.customer_state,
       f.order_count, f.total_spent, f.last_purchase, f.last_purchase_year,
       r.recency, r.rfm_score, r.customer_segment,
       CAST(CASE WHEN f.last_purchase_year = 2018 THEN 1 ELSE 0 END AS INTEGER) AS purchased_2018
FROM buyer_rows b
JOIN customer_features f ON b.customer_id = f.customer_id
JOIN rfm r ON b.customer_id = r.customer_id
