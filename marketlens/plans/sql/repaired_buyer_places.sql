, own AS (
    SELECT customer_id, customer_unique_id,
           regexp_replace(customer_zip_code_prefix, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS postal,
           upper(regexp_replace(customer_state, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')) AS st,
           nullif(trim(regexp_replace(lower(strip_accents(customer_city)), '\s+', ' ', 'g')), '') AS city
    FROM buyer_rows
),
places AS (
    SELECT customer_id, customer_unique_id, city,
           CASE WHEN regexp_full_match(postal, '[0-9]{1,5}') THEN lpad(postal, 5, '0') END AS postal_prefix,
           CASE WHEN regexp_full_match(st, '[A-Z]{2}') THEN st END AS state
    FROM own
),
states AS (
    SELECT postal_prefix, state, row_number() OVER (PARTITION BY postal_prefix ORDER BY count(*) DESC, state) AS rn
    FROM places WHERE postal_prefix IS NOT NULL AND state IS NOT NULL GROUP BY postal_prefix, state
),
cities AS (
    SELECT postal_prefix, city, row_number() OVER (PARTITION BY postal_prefix ORDER BY count(*) DESC, city) AS rn
    FROM places WHERE postal_prefix IS NOT NULL AND city IS NOT NULL GROUP BY postal_prefix, city
)
SELECT p.customer_id, p.customer_unique_id, p.postal_prefix,
       coalesce(p.city, c.city) AS city, coalesce(p.state, s.state) AS state,
       p.state IS NULL AND s.state IS NOT NULL AS state_filled, p.city IS NULL AND c.city IS NOT NULL AS city_filled
FROM places p
LEFT JOIN states s ON p.postal_prefix = s.postal_prefix AND s.rn = 1
LEFT JOIN cities c ON p.postal_prefix = c.postal_prefix AND c.rn = 1
