-- The warehouse after one load of the whole landing at 2025-01-01 00:00:00 UTC, as common
-- table expressions: bronze, order_return, dim_order_priority, dim_ship_mode, dim_product,
-- dim_customer, dim_date and fact.
WITH flags AS (
  SELECT order_id,
         CASE WHEN max(CASE WHEN return_flag = 'Yes' THEN 1 ELSE 0 END) = 1 THEN 'Yes'
              ELSE max(return_flag) END AS return_flag
  FROM return_rows WHERE order_id IS NOT NULL GROUP BY order_id
), ranked AS (
  SELECT *, CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
         row_number() OVER (PARTITION BY year(order_date), month(order_date), order_id
                            ORDER BY landed_ts DESC, order_id DESC, order_date DESC NULLS LAST, shipping_date DESC NULLS LAST, aging DESC NULLS LAST, ship_mode DESC NULLS LAST, product_category DESC NULLS LAST, product DESC NULLS LAST, sales DESC NULLS LAST, quantity DESC NULLS LAST, discount DESC NULLS LAST, profit DESC NULLS LAST, shipping_cost DESC NULLS LAST, order_priority DESC NULLS LAST, customer_id DESC NULLS LAST, customer_name DESC NULLS LAST, segment DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, country DESC NULLS LAST, region DESC NULLS LAST, file_name DESC NULLS LAST, landed_ts DESC NULLS LAST) AS rn
  FROM sales_rows WHERE order_id IS NOT NULL
), bronze AS (
  SELECT r.order_id, r.order_date, r.shipping_date, r.aging, r.ship_mode, r.product_category, r.product,
         r.sales, r.quantity, r.discount, r.profit, r.shipping_cost, r.order_priority, r.customer_id,
         r.customer_name, r.segment, r.city, r.state, r.country, r.region, f.return_flag,
         r.order_year, r.order_month,
         TIMESTAMPTZ '2025-01-01 00:00:00+00' AS created_ts, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS modified_ts
  FROM ranked r LEFT JOIN flags f ON r.order_id = f.order_id
  WHERE r.rn = 1
), order_return AS (
  SELECT order_id, return_flag, order_year, order_month FROM bronze WHERE return_flag = 'Yes'
), new_priority AS (
  SELECT order_priority,
         (SELECT coalesce(max(order_priority_id), 0) FROM priority_dim) + row_number() OVER (ORDER BY order_priority) AS order_priority_id
  FROM (SELECT DISTINCT order_priority FROM bronze WHERE order_priority IS NOT NULL) v
  WHERE order_priority NOT IN (SELECT order_priority FROM priority_dim WHERE order_priority IS NOT NULL)
), dim_order_priority AS (
  SELECT order_priority_id, order_priority FROM priority_dim
  UNION ALL SELECT order_priority_id, order_priority FROM new_priority
), new_ship_mode AS (
  SELECT ship_mode,
         (SELECT coalesce(max(ship_mode_id), 0) FROM ship_mode_dim) + row_number() OVER (ORDER BY ship_mode) AS ship_mode_id
  FROM (SELECT DISTINCT ship_mode FROM bronze WHERE ship_mode IS NOT NULL) v
  WHERE ship_mode NOT IN (SELECT ship_mode FROM ship_mode_dim WHERE ship_mode IS NOT NULL)
), dim_ship_mode AS (
  SELECT ship_mode_id, ship_mode FROM ship_mode_dim
  UNION ALL SELECT ship_mode_id, ship_mode FROM new_ship_mode
), new_product AS (
  SELECT product_category, product,
         (SELECT coalesce(max(product_id), 0) FROM product_dim) + row_number() OVER (ORDER BY product_category, product) AS product_id
  FROM (SELECT DISTINCT b.product_category, b.product FROM bronze b
        WHERE b.product_category IS NOT NULL AND b.product IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM product_dim p WHERE p.product_category = b.product_category AND p.product = b.product)) v
), dim_product AS (
  SELECT product_id, product_category, product FROM product_dim
  UNION ALL SELECT product_id, product_category, product FROM new_product
), customer_source AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC NULLS LAST, order_id DESC,
               shipping_date DESC NULLS LAST, aging DESC NULLS LAST, ship_mode DESC NULLS LAST,
               product_category DESC NULLS LAST, product DESC NULLS LAST, sales DESC NULLS LAST,
               quantity DESC NULLS LAST, discount DESC NULLS LAST, profit DESC NULLS LAST,
               shipping_cost DESC NULLS LAST, order_priority DESC NULLS LAST, customer_name DESC NULLS LAST,
               segment DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, country DESC NULLS LAST,
               region DESC NULLS LAST, return_flag DESC NULLS LAST) AS rn
    FROM bronze WHERE customer_id IS NOT NULL) c
  WHERE rn = 1
), dim_customer AS (
  SELECT coalesce(s.customer_id, t.customer_id) AS customer_id,
         CASE WHEN s.customer_id IS NOT NULL THEN s.customer_name ELSE t.customer_name END AS customer_name,
         CASE WHEN s.customer_id IS NOT NULL THEN s.segment ELSE t.segment END AS segment,
         CASE WHEN s.customer_id IS NOT NULL THEN s.city ELSE t.city END AS city,
         CASE WHEN s.customer_id IS NOT NULL THEN s.state ELSE t.state END AS state,
         CASE WHEN s.customer_id IS NOT NULL THEN s.country ELSE t.country END AS country,
         CASE WHEN s.customer_id IS NOT NULL THEN s.region ELSE t.region END AS region
  FROM customer_dim t FULL OUTER JOIN customer_source s ON t.customer_id = s.customer_id
), dim_date AS (
  SELECT CAST(d AS DATE) AS business_date, CAST(year(d) AS INTEGER) AS business_year,
         CAST(month(d) AS INTEGER) AS business_month, CAST(quarter(d) AS INTEGER) AS business_quarter,
         CAST(weekofyear(d) AS INTEGER) AS business_week
  FROM (SELECT min(order_date) AS lo, max(order_date) AS hi FROM bronze) b,
       generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) g(d)
  WHERE b.lo IS NOT NULL
), fact AS (
  SELECT b.order_id, b.sales AS price, CAST(b.quantity AS FLOAT) AS quantity,
         CAST(b.sales * CAST(b.quantity AS FLOAT) AS FLOAT) AS sales, b.discount, b.profit, b.shipping_cost,
         b.order_date, b.shipping_date, p.product_id, o.order_priority_id, CAST(m.ship_mode_id AS BIGINT) AS ship_mode_id,
         b.customer_id, b.order_year, b.order_month
  FROM bronze b
  JOIN dim_product p ON b.product_category = p.product_category AND b.product = p.product
  JOIN dim_ship_mode m ON b.ship_mode = m.ship_mode
  JOIN dim_order_priority o ON b.order_priority = o.order_priority
), measures AS (
  SELECT * FROM fact
)
