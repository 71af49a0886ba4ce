"""Reference SQL for the jobs, in DuckDB's dialect, over the landed tables as views.

Each constant states what one job returns, written independently of the
Spark code as plain SQL; the tests run both and compare. ``STAR_TABLES``
(``sql/star_tables.sql``) spells out the warehouse after one load of the whole
landing, so the star reports can be stated over it.
"""

from __future__ import annotations

from pathlib import Path

STAR_TABLES = (Path(__file__).parent / "sql" / "star_tables.sql").read_text()

# order_count and the six widened sums of the fact measures.
MEASURES = """count(*) AS order_count, sum(CAST(price AS DOUBLE)) AS price_sum,
  sum(CAST(quantity AS DOUBLE)) AS quantity_sum, sum(CAST(sales AS DOUBLE)) AS sales_sum,
  sum(CAST(discount AS DOUBLE)) AS discount_sum, sum(CAST(profit AS DOUBLE)) AS profit_sum,
  sum(CAST(shipping_cost AS DOUBLE)) AS shipping_cost_sum"""

SALES_COLS = """order_id, order_date, shipping_date, aging, ship_mode, product_category, product, sales,
  quantity, discount, profit, shipping_cost, order_priority, customer_id, customer_name, segment, city,
  state, country, region"""

ROW_DESC = """order_id DESC, order_date DESC NULLS LAST, shipping_date DESC NULLS LAST,
  aging DESC NULLS LAST, ship_mode DESC NULLS LAST, product_category DESC NULLS LAST,
  product DESC NULLS LAST, sales DESC NULLS LAST, quantity DESC NULLS LAST, discount DESC NULLS LAST,
  profit DESC NULLS LAST, shipping_cost DESC NULLS LAST, order_priority DESC NULLS LAST,
  customer_id DESC NULLS LAST, customer_name DESC NULLS LAST, segment DESC NULLS LAST,
  city DESC NULLS LAST, state DESC NULLS LAST, country DESC NULLS LAST, region DESC NULLS LAST,
  file_name DESC NULLS LAST, landed_ts DESC NULLS LAST"""

LANDING_MANIFEST = """
SELECT file_name,
       CASE WHEN starts_with(file_name, 'Sales_') THEN 'sales'
            WHEN starts_with(file_name, 'Returns_') THEN 'returns' ELSE 'other' END AS kind,
       size_bytes, modified_ts
FROM landed_files WHERE folder = 'Current' AND ends_with(file_name, '.csv')
"""

SALES_CHANGED_SINCE = """
SELECT order_id, order_date, quantity, sales, customer_id, file_name, landed_ts
FROM sales_rows WHERE landed_ts > TIMESTAMPTZ '2024-07-01 00:00:00+00'
"""

RETURNS_FLAGGED_SINCE = """
SELECT order_id, return_flag, file_name, landed_ts
FROM return_rows WHERE return_flag = 'Yes' AND landed_ts > TIMESTAMPTZ '2024-07-01 00:00:00+00'
"""

SALES_WITH_RETURN_FLAG = """
SELECT s.order_id, s.order_date, s.quantity, s.sales, s.file_name, s.landed_ts,
       r.return_flag, r.file_name AS return_file_name
FROM sales_rows s LEFT JOIN return_rows r ON s.order_id = r.order_id
"""

LATEST_ROW_PER_ORDER = f"""
SELECT {SALES_COLS}, file_name, landed_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_ts DESC, {ROW_DESC}) AS rn
  FROM sales_rows WHERE order_id IS NOT NULL) t
WHERE rn = 1
"""

PARTITIONS_TOUCHED_BY_LANDING = """
SELECT landed_ts, CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
       count(*) AS rows, count(DISTINCT order_id) AS distinct_orders
FROM sales_rows WHERE order_id IS NOT NULL GROUP BY 1, 2, 3
"""

UNMATCHED_RETURNS = """
SELECT r.order_id, r.return_flag, r.customer_name, r.sales_amount, r.file_name, r.landed_ts,
       coalesce((SELECT min(s.landed_ts) FROM sales_rows s WHERE s.order_id = r.order_id) < r.landed_ts, false)
         AS sold_earlier
FROM return_rows r
WHERE NOT EXISTS (SELECT 1 FROM sales_rows s WHERE s.order_id = r.order_id AND s.landed_ts = r.landed_ts)
"""

DUPLICATE_ORDER_REPORT = f"""
SELECT order_id, count(*) AS row_count,
       count(DISTINCT ({SALES_COLS})) AS versions,
       count(DISTINCT landed_ts) AS landings,
       count(DISTINCT (year(order_date), month(order_date))) AS months,
       min(landed_ts) AS first_landed_ts, max(landed_ts) AS last_landed_ts
FROM sales_rows WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) >= 2
"""

LATE_ARRIVING_SALES = """
SELECT CAST(date_trunc('month', CAST(timezone('UTC', landed_ts) AS DATE)) AS DATE) AS landing_month,
       CAST(year(order_date) AS INTEGER) AS order_year, count(*) AS late_rows,
       CAST(max(CAST(timezone('UTC', landed_ts) AS DATE) - order_date) AS INTEGER) AS max_lag_days
FROM sales_rows
WHERE order_date IS NOT NULL AND CAST(timezone('UTC', landed_ts) AS DATE) - order_date > 30
GROUP BY 1, 2
"""

SALES_QUALITY_REPORT = f"""
SELECT file_name, max(landed_ts) AS landed_ts, count(*) AS row_count,
       count(DISTINCT ({SALES_COLS}, file_name, landed_ts)) AS distinct_rows,
       count(DISTINCT order_id) AS distinct_order_ids,
       count(*) FILTER (WHERE order_id IS NULL) AS missing_order_id,
       count(*) FILTER (WHERE product_category IS NULL OR product IS NULL OR ship_mode IS NULL
                        OR order_priority IS NULL) AS missing_lookup,
       count(*) FILTER (WHERE order_date IS NULL) AS missing_order_date,
       count(*) FILTER (WHERE shipping_date < order_date) AS ship_before_order
FROM sales_rows GROUP BY file_name
"""

QUARANTINE_INVALID_SALES = """
SELECT reason, order_id, order_date, ship_mode, product_category, product, order_priority, customer_id,
       file_name, landed_ts
FROM (SELECT *, CASE WHEN order_id IS NULL THEN 'missing_order_id'
                     WHEN product_category IS NULL OR product IS NULL THEN 'missing_product'
                     WHEN ship_mode IS NULL THEN 'missing_ship_mode'
                     WHEN order_priority IS NULL THEN 'missing_priority' END AS reason
      FROM sales_rows) t
WHERE reason IS NOT NULL
"""

HIGH_WATER_MARKS = """
SELECT 'customer_dim' AS table_name, coalesce(max(modified_ts), TIMESTAMPTZ '1900-01-01 00:00:00+00') AS high_water_mark FROM customer_dim
UNION ALL SELECT 'product_dim', coalesce(max(modified_ts), TIMESTAMPTZ '1900-01-01 00:00:00+00') FROM product_dim
UNION ALL SELECT 'ship_mode_dim', coalesce(max(modified_ts), TIMESTAMPTZ '1900-01-01 00:00:00+00') FROM ship_mode_dim
UNION ALL SELECT 'priority_dim', coalesce(max(modified_ts), TIMESTAMPTZ '1900-01-01 00:00:00+00') FROM priority_dim
"""

MAX_SURROGATE_KEYS = """
SELECT 'product_dim' AS table_name, CAST(coalesce(max(product_id), 0) AS BIGINT) AS max_key FROM product_dim
UNION ALL SELECT 'ship_mode_dim', CAST(coalesce(max(ship_mode_id), 0) AS BIGINT) FROM ship_mode_dim
UNION ALL SELECT 'priority_dim', CAST(coalesce(max(order_priority_id), 0) AS BIGINT) FROM priority_dim
"""

ORDER_DATE_BOUNDS = """
SELECT first_order_date, last_order_date, CAST(last_order_date - first_order_date AS INTEGER) AS day_span
FROM (SELECT coalesce(min(order_date), DATE '1900-01-01') AS first_order_date,
             coalesce(max(order_date), DATE '1900-01-01') AS last_order_date FROM sales_rows) b
"""

DISTINCT_CUSTOMER_VERSIONS = """
SELECT customer_id, customer_name, segment, city, state, country, region, count(*) AS row_count,
       min(landed_ts) AS first_landed_ts, max(landed_ts) AS last_landed_ts
FROM sales_rows GROUP BY ALL
"""

DISTINCT_LABELS = """
SELECT 'ship_mode' AS attribute, ship_mode AS value, count(*) AS row_count FROM sales_rows GROUP BY 2
UNION ALL SELECT 'order_priority', order_priority, count(*) FROM sales_rows GROUP BY 2
UNION ALL SELECT 'product_category', product_category, count(*) FROM sales_rows GROUP BY 2
UNION ALL SELECT 'segment', segment, count(*) FROM sales_rows GROUP BY 2
UNION ALL SELECT 'region', region, count(*) FROM sales_rows GROUP BY 2
"""

RESOLVE_PRODUCT_KEYS = """
SELECT s.order_id, s.file_name, s.landed_ts, s.product_category, s.product, p.product_id
FROM sales_rows s JOIN product_dim p ON s.product_category = p.product_category AND s.product = p.product
"""

RESOLVE_STAR_KEYS = """
SELECT s.order_id, s.file_name, s.landed_ts, p.product_id, CAST(m.ship_mode_id AS BIGINT) AS ship_mode_id,
       o.order_priority_id
FROM sales_rows s
JOIN product_dim p ON s.product_category = p.product_category AND s.product = p.product
JOIN ship_mode_dim m ON s.ship_mode = m.ship_mode
JOIN priority_dim o ON s.order_priority = o.order_priority
"""

ASSIGN_NEW_PRODUCT_KEYS = """
SELECT product_category, product,
       (SELECT coalesce(max(product_id), 0) FROM product_dim) + row_number() OVER (ORDER BY product_category, product)
         AS product_id
FROM (SELECT DISTINCT s.product_category, s.product FROM sales_rows s
      WHERE s.product_category IS NOT NULL AND s.product IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM product_dim p
                        WHERE p.product_category = s.product_category AND p.product = s.product)) v
"""

_LATEST_CUSTOMER = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY landed_ts DESC, order_date DESC NULLS LAST,
                               order_id DESC NULLS LAST, {ROW_DESC}) AS rn
  FROM sales_rows WHERE customer_id IS NOT NULL) t WHERE rn = 1
"""

LATEST_ROW_PER_CUSTOMER = f"""
SELECT customer_id, customer_name, segment, city, state, country, region, landed_ts FROM ({_LATEST_CUSTOMER}) l
"""

CUSTOMER_DIM_UPDATES = f"""
SELECT s.customer_id,
       CASE WHEN t.customer_id IS NULL THEN 'insert' ELSE 'update' END AS change,
       t.segment AS old_segment, s.segment AS new_segment, t.city AS old_city, s.city AS new_city,
       t.region AS old_region, s.region AS new_region, s.customer_name AS new_customer_name
FROM ({_LATEST_CUSTOMER}) s LEFT JOIN customer_dim t ON s.customer_id = t.customer_id
WHERE t.customer_id IS NULL
   OR s.customer_name IS DISTINCT FROM t.customer_name OR s.segment IS DISTINCT FROM t.segment
   OR s.city IS DISTINCT FROM t.city OR s.state IS DISTINCT FROM t.state
   OR s.country IS DISTINCT FROM t.country OR s.region IS DISTINCT FROM t.region
"""

CUSTOMER_ATTRIBUTE_CHANGES = f"""
SELECT v.customer_id, v.versions, l.segment, l.city, l.state, l.country, l.region,
       l.landed_ts AS latest_landed_ts
FROM (SELECT customer_id, count(DISTINCT (segment, city, state, country, region)) AS versions
      FROM sales_rows WHERE customer_id IS NOT NULL GROUP BY customer_id) v
JOIN ({_LATEST_CUSTOMER}) l ON v.customer_id = l.customer_id
WHERE v.versions >= 2
"""

BATCH_CHANGE_SUMMARY = """
WITH landings AS (SELECT landed_ts FROM sales_rows UNION SELECT landed_ts FROM return_rows),
keyed AS (SELECT DISTINCT year(order_date) AS y, month(order_date) AS m, order_id, landed_ts
          FROM sales_rows WHERE order_id IS NOT NULL),
firsts AS (SELECT *, min(landed_ts) OVER (PARTITION BY y, m, order_id) AS first_ts FROM keyed),
per_keys AS (SELECT landed_ts, count(*) AS keys, count(*) FILTER (WHERE landed_ts = first_ts) AS inserted
             FROM firsts GROUP BY landed_ts),
per_rows AS (SELECT landed_ts, count(*) AS rows, count(*) FILTER (WHERE order_id IS NULL) AS rejected
             FROM sales_rows GROUP BY landed_ts),
per_unmatched AS (
  SELECT r.landed_ts, count(*) AS unmatched_returns FROM return_rows r
  WHERE NOT EXISTS (SELECT 1 FROM sales_rows s WHERE s.order_id = r.order_id AND s.landed_ts = r.landed_ts)
  GROUP BY r.landed_ts)
SELECT l.landed_ts, coalesce(r.rows, 0) AS rows, coalesce(r.rejected, 0) AS rejected,
       coalesce(k.keys, 0) AS keys, coalesce(k.inserted, 0) AS inserted,
       coalesce(k.keys, 0) - coalesce(k.inserted, 0) AS updated,
       coalesce(u.unmatched_returns, 0) AS unmatched_returns
FROM landings l LEFT JOIN per_rows r USING (landed_ts) LEFT JOIN per_keys k USING (landed_ts)
LEFT JOIN per_unmatched u USING (landed_ts)
"""

PARTITION_ROW_COUNTS = f"""
WITH flags AS (
  SELECT order_id, landed_ts,
         CASE WHEN max(CASE WHEN return_flag = 'Yes' THEN 1 ELSE 0 END) = 1 THEN 'Yes' ELSE max(return_flag) END
           AS return_flag
  FROM return_rows WHERE order_id IS NOT NULL GROUP BY order_id, landed_ts
), ranked AS (
  SELECT s.*, year(s.order_date) AS y, month(s.order_date) AS m,
         min(s.landed_ts) OVER (PARTITION BY year(s.order_date), month(s.order_date), s.order_id) AS created_ts,
         max(s.landed_ts) OVER (PARTITION BY year(s.order_date), month(s.order_date), s.order_id) AS modified_ts,
         row_number() OVER (PARTITION BY year(s.order_date), month(s.order_date), s.order_id
                            ORDER BY s.landed_ts DESC, {ROW_DESC.replace('order_id DESC', 's.order_id DESC')}) AS rn
  FROM sales_rows s WHERE s.order_id IS NOT NULL
)
SELECT CAST(r.y AS INTEGER) AS order_year, CAST(r.m AS INTEGER) AS order_month, count(*) AS rows,
       count(*) FILTER (WHERE f.return_flag = 'Yes') AS returned, max(r.modified_ts) AS last_modified_ts
FROM ranked r LEFT JOIN flags f ON r.order_id = f.order_id AND r.landed_ts = f.landed_ts
WHERE r.rn = 1 GROUP BY 1, 2
"""

LOAD_BRONZE_SALES = STAR_TABLES + " SELECT * FROM bronze"

PREVIEW_BRONZE = STAR_TABLES + """
SELECT order_year, order_month, order_id, order_date, customer_id, product, quantity, sales, return_flag
FROM bronze ORDER BY order_year NULLS FIRST, order_month NULLS FIRST, order_id LIMIT 1000
"""

LOAD_ORDER_RETURN = STAR_TABLES + """
SELECT order_id, return_flag, order_year, order_month, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS created_ts,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS modified_ts FROM order_return
"""

BRONZE_PARTITION_STATS = STAR_TABLES + """
SELECT order_year, order_month, count(*) AS rows, count(*) FILTER (WHERE return_flag = 'Yes') AS returned,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       max(modified_ts) AS last_modified_ts
FROM bronze GROUP BY 1, 2
"""

LOAD_DIM_DATE = STAR_TABLES + " SELECT * FROM dim_date"

LOAD_DIM_ORDER_PRIORITY = STAR_TABLES + """
SELECT d.order_priority_id, d.order_priority,
       coalesce(p.created_ts, TIMESTAMPTZ '2025-01-01 00:00:00+00') AS created_ts,
       CASE WHEN d.order_priority IN (SELECT order_priority FROM bronze WHERE order_priority IS NOT NULL)
            THEN TIMESTAMPTZ '2025-01-01 00:00:00+00' ELSE p.modified_ts END AS modified_ts
FROM dim_order_priority d LEFT JOIN priority_dim p ON d.order_priority_id = p.order_priority_id
"""

LOAD_DIM_SHIP_MODE = STAR_TABLES + """
SELECT d.ship_mode_id, d.ship_mode, coalesce(p.created_ts, TIMESTAMPTZ '2025-01-01 00:00:00+00') AS created_ts,
       CASE WHEN d.ship_mode IN (SELECT ship_mode FROM bronze WHERE ship_mode IS NOT NULL)
            THEN TIMESTAMPTZ '2025-01-01 00:00:00+00' ELSE p.modified_ts END AS modified_ts
FROM dim_ship_mode d LEFT JOIN ship_mode_dim p ON d.ship_mode_id = p.ship_mode_id
"""

LOAD_DIM_PRODUCT = STAR_TABLES + """
SELECT d.product_id, d.product_category, d.product,
       coalesce(p.created_ts, TIMESTAMPTZ '2025-01-01 00:00:00+00') AS created_ts,
       CASE WHEN EXISTS (SELECT 1 FROM bronze b WHERE b.product_category = d.product_category
                                                 AND b.product = d.product)
            THEN TIMESTAMPTZ '2025-01-01 00:00:00+00' ELSE p.modified_ts END AS modified_ts
FROM dim_product d LEFT JOIN product_dim p ON d.product_id = p.product_id
"""

LOAD_DIM_CUSTOMER = STAR_TABLES + """
SELECT d.*, coalesce(t.created_ts, TIMESTAMPTZ '2025-01-01 00:00:00+00') AS created_ts,
       CASE WHEN d.customer_id IN (SELECT customer_id FROM customer_source)
            THEN TIMESTAMPTZ '2025-01-01 00:00:00+00' ELSE t.modified_ts END AS modified_ts
FROM dim_customer d LEFT JOIN customer_dim t ON d.customer_id = t.customer_id
"""

LOAD_FACT_SALES = STAR_TABLES + """
SELECT *, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS created_ts, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS modified_ts
FROM fact
"""

LOAD_STAR_BATCH = STAR_TABLES + """
SELECT 'bronze_sales' AS table_name, count(*) AS row_count FROM bronze
UNION ALL SELECT 'order_return', count(*) FROM order_return
UNION ALL SELECT 'dim_order_priority', count(*) FROM dim_order_priority
UNION ALL SELECT 'dim_ship_mode', count(*) FROM dim_ship_mode
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'fact_sales', count(*) FROM fact
"""

UNRESOLVED_FACT_ROWS = STAR_TABLES + """
SELECT * FROM (
  SELECT b.order_year, b.order_month, b.order_id, b.product_category, b.product, b.ship_mode, b.order_priority,
         NOT EXISTS (SELECT 1 FROM product_dim p WHERE p.product_category = b.product_category
                                                    AND p.product = b.product) AS missing_product,
         NOT EXISTS (SELECT 1 FROM ship_mode_dim m WHERE m.ship_mode = b.ship_mode) AS missing_ship_mode,
         NOT EXISTS (SELECT 1 FROM priority_dim o WHERE o.order_priority = b.order_priority) AS missing_priority
  FROM bronze b) t
WHERE missing_product OR missing_ship_mode OR missing_priority
"""

RECONCILE_BRONZE_FACT = STAR_TABLES + """
SELECT b.order_year, b.order_month, b.bronze_rows, coalesce(f.fact_rows, 0) AS fact_rows,
       b.bronze_rows - coalesce(f.fact_rows, 0) AS dropped_rows, b.bronze_sales, f.fact_sales
FROM (SELECT order_year, order_month, count(*) AS bronze_rows,
             sum(CAST(sales AS DOUBLE) * CAST(quantity AS DOUBLE)) AS bronze_sales
      FROM bronze GROUP BY 1, 2) b
LEFT JOIN (SELECT order_year, order_month, count(*) AS fact_rows, sum(CAST(sales AS DOUBLE)) AS fact_sales
           FROM fact GROUP BY 1, 2) f
  ON b.order_year IS NOT DISTINCT FROM f.order_year AND b.order_month IS NOT DISTINCT FROM f.order_month
"""

DIMENSION_ORPHANS = STAR_TABLES + """
SELECT 'calendar' AS relationship, count(*) AS orphan_rows FROM fact f
  WHERE NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.business_date = f.order_date)
UNION ALL SELECT 'customer', count(*) FROM fact f
  WHERE NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_id = f.customer_id)
UNION ALL SELECT 'product', count(*) FROM fact f
  WHERE NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_id = f.product_id)
UNION ALL SELECT 'ship_mode', count(*) FROM fact f
  WHERE NOT EXISTS (SELECT 1 FROM dim_ship_mode d WHERE d.ship_mode_id = f.ship_mode_id)
UNION ALL SELECT 'priority', count(*) FROM fact f
  WHERE NOT EXISTS (SELECT 1 FROM dim_order_priority d WHERE d.order_priority_id = f.order_priority_id)
UNION ALL SELECT 'return', count(*) FROM order_return r
  WHERE NOT EXISTS (SELECT 1 FROM fact f WHERE f.order_id = r.order_id)
"""

SALES_TOTALS = STAR_TABLES + f" SELECT {MEASURES} FROM fact"

SALES_BY_YEAR = STAR_TABLES + f"""
SELECT d.business_year AS order_year, {MEASURES}
FROM fact LEFT JOIN dim_date d ON fact.order_date = d.business_date GROUP BY 1
"""

SALES_BY_MONTH = STAR_TABLES + f"""
SELECT d.business_year AS order_year, d.business_month AS order_month, {MEASURES}
FROM fact LEFT JOIN dim_date d ON fact.order_date = d.business_date GROUP BY 1, 2
"""

SALES_BY_QUARTER = STAR_TABLES + f"""
SELECT d.business_year AS order_year, d.business_quarter AS order_quarter, {MEASURES}
FROM fact LEFT JOIN dim_date d ON fact.order_date = d.business_date GROUP BY 1, 2
"""

SALES_BY_ISO_WEEK = STAR_TABLES + f"""
SELECT d.business_year AS order_year, d.business_week AS iso_week, {MEASURES}
FROM fact LEFT JOIN dim_date d ON fact.order_date = d.business_date GROUP BY 1, 2
"""

SALES_BY_DAY = STAR_TABLES + f" SELECT order_date, {MEASURES} FROM fact GROUP BY 1"

SALES_BY_PRIORITY = STAR_TABLES + f"""
SELECT o.order_priority, {MEASURES}
FROM fact LEFT JOIN dim_order_priority o ON fact.order_priority_id = o.order_priority_id GROUP BY 1
"""

SALES_BY_CUSTOMER_GEOGRAPHY = STAR_TABLES + f"""
SELECT c.region, c.country, c.state, c.city, {MEASURES}
FROM fact LEFT JOIN dim_customer c ON fact.customer_id = c.customer_id GROUP BY 1, 2, 3, 4
"""

SALES_BY_SEGMENT = STAR_TABLES + f"""
SELECT c.segment, {MEASURES}
FROM fact LEFT JOIN dim_customer c ON fact.customer_id = c.customer_id GROUP BY 1
"""

SALES_BY_RETURN_FLAG = STAR_TABLES + f"""
SELECT fact.order_id IN (SELECT order_id FROM order_return) AS returned, {MEASURES} FROM fact GROUP BY 1
"""

RETURNED_ORDER_TOTALS = STAR_TABLES + f"""
SELECT {MEASURES} FROM fact WHERE order_id IN (SELECT order_id FROM order_return)
"""

SALES_BY_PRODUCT = STAR_TABLES + f"""
SELECT fact.product_id, p.product_category, p.product, {MEASURES}
FROM fact LEFT JOIN dim_product p ON fact.product_id = p.product_id GROUP BY 1, 2, 3
"""

SALES_BY_CATEGORY = STAR_TABLES + f"""
SELECT p.product_category, {MEASURES}
FROM fact LEFT JOIN dim_product p ON fact.product_id = p.product_id GROUP BY 1
"""

SALES_BY_SHIP_MODE = STAR_TABLES + f"""
SELECT m.ship_mode, {MEASURES}
FROM fact LEFT JOIN dim_ship_mode m ON fact.ship_mode_id = m.ship_mode_id GROUP BY 1
"""

STAR_SLICE = STAR_TABLES + f"""
SELECT c.region, m.ship_mode, {MEASURES}
FROM fact LEFT JOIN dim_customer c ON fact.customer_id = c.customer_id
LEFT JOIN dim_ship_mode m ON fact.ship_mode_id = m.ship_mode_id
LEFT JOIN dim_date d ON fact.order_date = d.business_date
WHERE c.segment IN ('Corporate') AND d.business_year IN (2023, 2024)
GROUP BY 1, 2
"""

SALES_BY_YEAR_REGION_CATEGORY = STAR_TABLES + """
SELECT d.business_year AS order_year, c.region, p.product_category, count(*) AS order_count,
       count(*) FILTER (WHERE fact.order_id IN (SELECT order_id FROM order_return)) AS returned_orders,
       CAST(sum(CAST(round(CAST(fact.sales AS DOUBLE) * 100) AS BIGINT)) AS BIGINT) AS sales_cents,
       CAST(sum(CAST(round(CAST(fact.profit AS DOUBLE) * 100) AS BIGINT)) AS BIGINT) AS profit_cents
FROM fact LEFT JOIN dim_date d ON fact.order_date = d.business_date
LEFT JOIN dim_customer c ON fact.customer_id = c.customer_id
LEFT JOIN dim_product p ON fact.product_id = p.product_id
GROUP BY 1, 2, 3
"""

RETURN_RATE_BY_CATEGORY = STAR_TABLES + """
SELECT p.product_category, count(*) AS orders,
       count(*) FILTER (WHERE fact.order_id IN (SELECT order_id FROM order_return)) AS returned_orders,
       CAST(count(*) FILTER (WHERE fact.order_id IN (SELECT order_id FROM order_return)) AS DOUBLE) / count(*)
         AS return_rate
FROM fact LEFT JOIN dim_product p ON fact.product_id = p.product_id GROUP BY 1
"""

RETURN_RATE_BY_SHIP_MODE = STAR_TABLES + """
SELECT m.ship_mode, o.order_priority, count(*) AS orders,
       count(*) FILTER (WHERE fact.order_id IN (SELECT order_id FROM order_return)) AS returned_orders,
       CAST(count(*) FILTER (WHERE fact.order_id IN (SELECT order_id FROM order_return)) AS DOUBLE) / count(*)
         AS return_rate
FROM fact LEFT JOIN dim_ship_mode m ON fact.ship_mode_id = m.ship_mode_id
LEFT JOIN dim_order_priority o ON fact.order_priority_id = o.order_priority_id GROUP BY 1, 2
"""

RETURNS_BY_MONTH = STAR_TABLES + """
SELECT r.order_year, r.order_month, count(*) AS returned_orders, count(f.order_id) AS in_fact,
       sum(CAST(f.sales AS DOUBLE)) AS returned_sales
FROM order_return r LEFT JOIN fact f
  ON r.order_id = f.order_id AND r.order_year IS NOT DISTINCT FROM f.order_year
 AND r.order_month IS NOT DISTINCT FROM f.order_month
GROUP BY 1, 2
"""

TOP_CUSTOMERS_BY_SALES = STAR_TABLES + """
SELECT CAST(row_number() OVER (ORDER BY t.sales_sum DESC NULLS LAST, t.customer_id) AS INTEGER) AS rank,
       t.customer_id, c.customer_name, c.segment, t.order_count, t.sales_sum
FROM (SELECT customer_id, sum(CAST(sales AS DOUBLE)) AS sales_sum, count(*) AS order_count
      FROM fact WHERE customer_id IS NOT NULL GROUP BY 1) t
LEFT JOIN dim_customer c ON t.customer_id = c.customer_id
QUALIFY rank <= 100
"""

TOP_PRODUCTS_BY_PROFIT = STAR_TABLES + """
SELECT product_category, rank, product_id, product, profit_sum FROM (
  SELECT p.product_category, t.product_id, p.product, t.profit_sum,
         CAST(row_number() OVER (PARTITION BY p.product_category
                                 ORDER BY t.profit_sum DESC NULLS LAST, t.product_id) AS INTEGER) AS rank
  FROM (SELECT product_id, sum(CAST(profit AS DOUBLE)) AS profit_sum FROM fact GROUP BY 1) t
  LEFT JOIN dim_product p ON t.product_id = p.product_id) r
WHERE rank <= 5
"""

MONTHLY_SALES_RUNNING_TOTAL = STAR_TABLES + """
SELECT order_year, order_month, sales_sum,
       sum(sales_sum) OVER (PARTITION BY order_year ORDER BY order_month) AS ytd_sales
FROM (SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
             sum(CAST(sales AS DOUBLE)) AS sales_sum
      FROM fact WHERE order_date IS NOT NULL GROUP BY 1, 2) m
"""

YEAR_OVER_YEAR_BY_REGION = STAR_TABLES + """
, y AS (
  SELECT c.region, CAST(year(f.order_date) AS INTEGER) AS order_year, sum(CAST(f.sales AS DOUBLE)) AS sales_sum
  FROM fact f LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
  WHERE f.order_date IS NOT NULL GROUP BY 1, 2)
SELECT a.region, a.order_year, a.sales_sum, b.sales_sum AS prior_sales,
       CASE WHEN b.sales_sum IS NULL OR b.sales_sum = 0 THEN NULL
            ELSE (a.sales_sum - b.sales_sum) / b.sales_sum END AS growth
FROM y a LEFT JOIN y b ON a.region IS NOT DISTINCT FROM b.region AND b.order_year = a.order_year - 1
"""

CUSTOMER_FIRST_LAST_ORDER = STAR_TABLES + """
SELECT customer_id, count(*) AS orders, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       CAST(max(order_date) - min(order_date) AS INTEGER) AS active_days, sum(CAST(sales AS DOUBLE)) AS sales_sum
FROM fact WHERE customer_id IS NOT NULL GROUP BY 1
"""

NEW_CUSTOMERS_BY_MONTH = STAR_TABLES + """
SELECT first_year, first_month, new_customers,
       CAST(sum(new_customers) OVER (ORDER BY first_year, first_month) AS BIGINT) AS cumulative_customers
FROM (SELECT CAST(year(f) AS INTEGER) AS first_year, CAST(month(f) AS INTEGER) AS first_month,
             count(*) AS new_customers
      FROM (SELECT customer_id, min(order_date) AS f FROM fact
            WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1) c GROUP BY 1, 2) m
"""

SHIPPING_DELAY_BY_MODE = STAR_TABLES + """
SELECT m.ship_mode, count(*) AS rows, avg(CAST(f.shipping_date - f.order_date AS DOUBLE)) AS avg_days,
       CAST(max(f.shipping_date - f.order_date) AS INTEGER) AS max_days,
       count(*) FILTER (WHERE f.shipping_date < f.order_date) AS negative_rows
FROM fact f LEFT JOIN dim_ship_mode m ON f.ship_mode_id = m.ship_mode_id
WHERE f.order_date IS NOT NULL AND f.shipping_date IS NOT NULL GROUP BY 1
"""

DISCOUNT_BAND_PROFIT = STAR_TABLES + """
SELECT discount, count(*) AS orders, sum(CAST(sales AS DOUBLE)) AS sales_sum,
       sum(CAST(profit AS DOUBLE)) AS profit_sum,
       CASE WHEN sum(CAST(sales AS DOUBLE)) IS NULL OR sum(CAST(profit AS DOUBLE)) IS NULL
                 OR sum(CAST(sales AS DOUBLE)) = 0 THEN NULL
            ELSE sum(CAST(profit AS DOUBLE)) / sum(CAST(sales AS DOUBLE)) END AS margin
FROM fact GROUP BY 1
"""

REFUSE_CONFLICTING_LANDINGS = f"""
WITH s AS (
  SELECT DISTINCT landed_ts, year(order_date) AS y, month(order_date) AS m, {SALES_COLS}
  FROM sales_rows WHERE order_id IS NOT NULL
), k AS (SELECT landed_ts, y, m, order_id, count(*) AS n FROM s GROUP BY ALL
), l AS (
  SELECT r.landed_ts, count(k.n) AS keys, count(*) FILTER (WHERE k.n > 1) AS repeated_keys
  FROM (SELECT DISTINCT landed_ts FROM sales_rows) r LEFT JOIN k ON k.landed_ts = r.landed_ts GROUP BY 1
), added AS (
  SELECT t AS landed_ts, count(*) AS inserted FROM (
    SELECT min(k.landed_ts) AS t FROM k JOIN l ON k.landed_ts = l.landed_ts WHERE l.repeated_keys = 0
    GROUP BY k.y, k.m, k.order_id) f GROUP BY 1)
SELECT l.landed_ts, repeated_keys > 0 AS refused, repeated_keys, coalesce(inserted, 0) AS inserted,
       CASE WHEN repeated_keys > 0 THEN 0 ELSE keys - coalesce(inserted, 0) END AS updated,
       CAST(sum(coalesce(inserted, 0)) OVER (ORDER BY l.landed_ts) AS BIGINT) AS bronze_rows
FROM l LEFT JOIN added ON l.landed_ts = added.landed_ts
"""

LOAD_CUSTOMER_HISTORY = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id, landed_ts ORDER BY order_date DESC NULLS LAST,
      order_id DESC NULLS LAST, shipping_date DESC NULLS LAST, aging DESC NULLS LAST, ship_mode DESC NULLS LAST,
      product_category DESC NULLS LAST, product DESC NULLS LAST, sales DESC NULLS LAST, quantity DESC NULLS LAST,
      discount DESC NULLS LAST, profit DESC NULLS LAST, shipping_cost DESC NULLS LAST, order_priority DESC NULLS LAST,
      customer_name DESC NULLS LAST, segment DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST,
      country DESC NULLS LAST, region DESC NULLS LAST, file_name DESC) AS n
  FROM sales_rows WHERE customer_id IS NOT NULL
), known AS (
  SELECT *, (customer_name, segment, city, state, country, region) AS now FROM ranked WHERE n = 1
), marked AS (
  SELECT *, row_number() OVER w AS i, lag(now) OVER w AS before FROM known WINDOW w AS (PARTITION BY customer_id ORDER BY landed_ts)
)
SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS version, customer_name, segment, city, state, country, region,
       landed_ts AS valid_from, lead(landed_ts) OVER w AS valid_to, lead(landed_ts) OVER w IS NULL AS is_current
FROM marked WHERE i = 1 OR now IS DISTINCT FROM before
WINDOW w AS (PARTITION BY customer_id ORDER BY landed_ts)
"""

CUSTOMER_COHORT_RETENTION = STAR_TABLES + """
, f AS (SELECT *, date_trunc('month', order_date)::DATE AS month FROM fact
        WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), c AS (SELECT customer_id, min(month) AS cohort_month FROM f GROUP BY 1
), size AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_month, CAST(datediff('month', c.cohort_month, f.month) AS INTEGER) AS months_later, size.cohort_size,
       count(DISTINCT f.customer_id) AS active_customers,
       count(DISTINCT f.customer_id) / size.cohort_size AS retention, sum(CAST(f.sales AS DOUBLE)) AS sales_sum
FROM f JOIN c ON f.customer_id = c.customer_id JOIN size ON size.cohort_month = c.cohort_month GROUP BY 1, 2, 3
"""

PRODUCTS_BOUGHT_TOGETHER = STAR_TABLES + """
, b AS (SELECT DISTINCT product_id, customer_id FROM fact WHERE customer_id IS NOT NULL
), n AS (SELECT product_id, count(*) AS buyers FROM b GROUP BY 1
), pairs AS (
  SELECT x.product_id, y.product_id AS other_product_id, count(*) AS shared
  FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.product_id <> y.product_id GROUP BY 1, 2
), scored AS (
  SELECT pairs.*, shared / (n.buyers + m.buyers - shared) AS similarity
  FROM pairs JOIN n ON n.product_id = pairs.product_id JOIN n m ON m.product_id = pairs.other_product_id
), best AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, other_product_id) AS rank FROM scored
)
SELECT r.product_id, CAST(rank AS INTEGER) AS rank, p.product, other_product_id, o.product AS other_product,
       shared AS shared_customers, similarity
FROM best r LEFT JOIN dim_product p ON p.product_id = r.product_id
LEFT JOIN dim_product o ON o.product_id = other_product_id WHERE rank <= 5
"""

PUBLISH_CUSTOMER_GROUPS = STAR_TABLES + """
, c5 AS (
  SELECT f.customer_id, segment, region, country, state, city, count(*) AS orders, sum(CAST(sales AS DOUBLE)) AS sales_sum
  FROM fact f LEFT JOIN dim_customer d ON f.customer_id = d.customer_id WHERE f.customer_id IS NOT NULL GROUP BY ALL
)""" + "".join(f"""
, n{d} AS (SELECT *, count(*) OVER (PARTITION BY {', '.join(['segment', 'region', 'country', 'state', 'city'][:d] or ['1'])}) AS n
  FROM c{d}), c{d - 1} AS (SELECT * EXCLUDE n FROM n{d} WHERE n < 10)""".replace("c-1", "left_over")
                for d in range(5, -1, -1)) + " UNION ALL ".join(f"""
SELECT CAST({d} AS INTEGER) AS detail, {', '.join(c if i < d else f'NULL AS {c}' for i, c in enumerate(
    ['segment', 'region', 'country', 'state', 'city']))},
       count(*) AS customers, CAST(sum(orders) AS BIGINT) AS orders, sum(sales_sum) AS sales_sum
FROM n{d} WHERE n >= 10 {'GROUP BY ' + ', '.join(['segment', 'region', 'country', 'state', 'city'][:d]) if d else 'HAVING count(*) > 0'}"""
    for d in range(5, -1, -1))

BUILD_SILVER_SALES = f"""
WITH labels AS (
  UNPIVOT (SELECT ship_mode, product_category, order_priority, segment, region FROM sales_rows)
  ON ship_mode, product_category, order_priority, segment, region INTO NAME attribute VALUE value
), spelled AS (
  SELECT attribute, trim(value, E' \\t\\r\\n') AS value, count(*) AS n FROM labels GROUP BY 1, 2
), chosen AS (
  SELECT attribute, lower(value) AS folded, value AS spelling FROM spelled WHERE value <> ''
  QUALIFY row_number() OVER (PARTITION BY attribute, lower(value) ORDER BY n DESC, value) = 1
), latest AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_ts DESC, {ROW_DESC}) AS rn
  FROM sales_rows WHERE order_id IS NOT NULL)
SELECT order_id, order_date, shipping_date, nullif(trim(aging, E' \\t\\r\\n'), '') AS aging, a.spelling AS ship_mode,
       b.spelling AS product_category, nullif(trim(product, E' \\t\\r\\n'), '') AS product, sales, quantity, discount,
       profit, shipping_cost, c.spelling AS order_priority, customer_id,
       nullif(trim(customer_name, E' \\t\\r\\n'), '') AS customer_name, d.spelling AS segment,
       nullif(trim(city, E' \\t\\r\\n'), '') AS city, nullif(trim(state, E' \\t\\r\\n'), '') AS state,
       nullif(trim(country, E' \\t\\r\\n'), '') AS country, e.spelling AS region,
       EXISTS (SELECT 1 FROM return_rows r WHERE r.order_id = l.order_id
               AND lower(trim(r.return_flag, E' \\t\\r\\n')) = 'yes') AS returned
FROM latest l
LEFT JOIN chosen a ON a.attribute = 'ship_mode' AND a.folded = lower(trim(l.ship_mode, E' \\t\\r\\n'))
LEFT JOIN chosen b ON b.attribute = 'product_category' AND b.folded = lower(trim(l.product_category, E' \\t\\r\\n'))
LEFT JOIN chosen c ON c.attribute = 'order_priority' AND c.folded = lower(trim(l.order_priority, E' \\t\\r\\n'))
LEFT JOIN chosen d ON d.attribute = 'segment' AND d.folded = lower(trim(l.segment, E' \\t\\r\\n'))
LEFT JOIN chosen e ON e.attribute = 'region' AND e.folded = lower(trim(l.region, E' \\t\\r\\n'))
WHERE rn = 1
"""

MONTH_CLOSE_RESTATEMENTS = f"""
WITH months AS (
  SELECT DISTINCT date_trunc('month', order_date)::DATE AS month FROM sales_rows WHERE order_date IS NOT NULL
), views AS (
  SELECT month, 'first' AS view, (month + INTERVAL 1 MONTH + INTERVAL 7 DAY)::TIMESTAMP AT TIME ZONE 'UTC' AS until FROM months
  UNION ALL SELECT month, 'last', TIMESTAMPTZ '9999-01-01 00:00:00+00' FROM months
), known AS (
  SELECT month, view, order_id, order_date, CAST(sales AS DOUBLE) * CAST(quantity AS DOUBLE) AS value
  FROM views JOIN sales_rows ON landed_ts < until WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY month, view, order_id ORDER BY landed_ts DESC, {ROW_DESC}) = 1
), counted AS (SELECT * FROM known WHERE date_trunc('month', order_date)::DATE = month
), f AS (SELECT * FROM counted WHERE view = 'first'), l AS (SELECT * FROM counted WHERE view = 'last')
SELECT coalesce(f.month, l.month) AS order_month, count(f.order_id) AS first_orders, count(l.order_id) AS last_orders,
       sum(f.value) AS first_sales, sum(l.value) AS last_sales, count(*) FILTER (WHERE f.order_id IS NULL) AS added_orders,
       count(*) FILTER (WHERE l.order_id IS NULL) AS removed_orders,
       count(*) FILTER (WHERE f.order_id IS NOT NULL AND l.order_id IS NOT NULL AND f.value IS DISTINCT FROM l.value)
         AS changed_orders
FROM f FULL JOIN l ON f.month = l.month AND f.order_id = l.order_id GROUP BY 1
"""

ERASE_CUSTOMERS = STAR_TABLES + """
SELECT 'bronze_sales' AS table_name, count(*) AS row_count, count(*) FILTER (WHERE customer_id = 'C000-000001') AS erased_rows,
       CAST(NULL AS DOUBLE) AS sales_sum FROM bronze
UNION ALL SELECT 'order_return', count(*), 0, NULL FROM order_return
UNION ALL SELECT 'dim_order_priority', count(*), 0, NULL FROM dim_order_priority
UNION ALL SELECT 'dim_ship_mode', count(*), 0, NULL FROM dim_ship_mode
UNION ALL SELECT 'dim_date', count(*), 0, NULL FROM dim_date
UNION ALL SELECT 'dim_customer', count(*) FILTER (WHERE customer_id <> 'C000-000001'),
       count(*) FILTER (WHERE customer_id = 'C000-000001'), NULL FROM dim_customer
UNION ALL SELECT 'dim_product', count(*), 0, NULL FROM dim_product
UNION ALL SELECT 'fact_sales', count(*), count(*) FILTER (WHERE customer_id = 'C000-000001'), sum(CAST(sales AS DOUBLE)) FROM fact
"""


def all_queries() -> dict[str, str]:
    """Reference SQL by job name."""
    return {name.lower(): sql for name, sql in globals().items()
            if name.isupper() and not name.startswith("_")
            and name not in ("STAR_TABLES", "MEASURES", "SALES_COLS", "ROW_DESC")}
