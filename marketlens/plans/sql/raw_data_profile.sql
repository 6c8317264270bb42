, texts AS (
    SELECT 'buyers' AS table_name, column_name, value FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM buyers)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'purchase_orders', column_name, value FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM purchase_orders)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'order_payments', column_name, value FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM order_payments)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'order_lines', column_name, value FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM order_lines)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
present AS (
    SELECT table_name, column_name, CASE WHEN value NOT IN (
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A',
        'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN value END AS value
    FROM texts
),
amounts AS (
    SELECT table_name, column_name, CAST(value AS DECIMAL(28,10)) AS amount FROM present
    WHERE column_name IN ('payment_installments', 'payment_value', 'price', 'freight_value')
),
quartiles AS (
    SELECT table_name, column_name, quantile_disc(amount, 0.25) AS lower_q, quantile_disc(amount, 0.75) AS upper_q
    FROM amounts GROUP BY ALL
),
outliers AS (
    SELECT table_name, column_name, lower_q, upper_q,
           count(*) FILTER (2 * (lower_q - amount) > 3 * (upper_q - lower_q) OR 2 * (amount - upper_q) > 3 * (upper_q - lower_q)) AS outliers
    FROM amounts JOIN quartiles USING (table_name, column_name) GROUP BY ALL
),
counts AS (
    SELECT table_name, column_name, count(*) AS rows, count(*) - count(value) AS missing, count(DISTINCT value) AS distinct_values
    FROM present GROUP BY ALL
)
SELECT table_name, column_name, rows, missing, distinct_values, CAST(lower_q AS DOUBLE) AS lower_quartile,
       CAST(upper_q AS DOUBLE) AS upper_quartile, outliers
FROM counts LEFT JOIN outliers USING (table_name, column_name)
