"""Reference SQL (DuckDB dialect) for the product queries; see
:mod:`lakemart.plans.order_queries_sql` for the conventions."""

from lakemart.plans.order_queries_sql import SILVER_AND_FACT_CTE

CLASSIFIED_RESPONSES_CTE = """
parsed_responses AS (
  SELECT response_id, vendor, keyword, page, fetched_at, status, body,
         coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS is_obj
  FROM search_responses
),
classified AS (
  SELECT *,
    CASE WHEN status IS NULL OR status <> 200 OR body IS NULL THEN 'failed'
         WHEN NOT is_obj THEN 'unreadable'
         WHEN coalesce(json_type(body, '$.data') <> 'ARRAY', true)
              OR json_array_length(body, '$.data') = 0 THEN 'empty'
         ELSE 'ok' END AS outcome
  FROM parsed_responses
)"""

CRAWL_ROWS_CTE = CLASSIFIED_RESPONSES_CTE + """,
elements AS (
  SELECT response_id, vendor, fetched_at, json_extract(body, '$.data') AS data,
         unnest(range(CAST(json_array_length(body, '$.data') AS BIGINT))) AS pos
  FROM classified WHERE outcome = 'ok'
),
crawl AS (
  SELECT vendor,
         json_extract_string(data, '$[' || pos || '].id') AS vendor_product_id,
         json_extract_string(data, '$[' || pos || '].name') AS title,
         TRY_CAST(json_extract_string(data, '$[' || pos || '].price') AS DOUBLE) AS price,
         TRY_CAST(json_extract_string(data, '$[' || pos || '].original_price') AS DOUBLE) AS original_price,
         TRY_CAST(json_extract_string(data, '$[' || pos || '].rating_average') AS DOUBLE) AS rating_average,
         TRY_CAST(json_extract_string(data, '$[' || pos || '].review_count') AS DOUBLE) AS review_count,
         json_extract_string(data, '$[' || pos || '].thumbnail_url') AS image_url,
         fetched_at, response_id, pos
  FROM elements
)"""

SILVER_PRODUCTS_CTE = CRAWL_ROWS_CTE + """,
silver_products AS (
  SELECT vendor_product_id AS product_id, title, price, original_price, rating_average,
         review_count, vendor, image_url, 'Unknown' AS category
  FROM crawl WHERE vendor_product_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY vendor_product_id
                             ORDER BY fetched_at DESC, response_id DESC, pos DESC) = 1
),
dim_products AS (
  SELECT product_id, title, price, image_url, category, rating_average FROM silver_products
)"""

CRAWL_PRODUCTS_LANDING_SQL = "WITH " + CRAWL_ROWS_CTE + """
SELECT vendor, vendor_product_id, title, price, original_price, rating_average, review_count,
       image_url, fetched_at FROM crawl"""

SILVER_PRODUCTS_SQL = "WITH " + SILVER_PRODUCTS_CTE + "\nSELECT * FROM silver_products"

DIM_PRODUCTS_SQL = "WITH " + SILVER_PRODUCTS_CTE + "\nSELECT * FROM dim_products"

PRODUCT_DISCOUNTS_SQL = "WITH " + SILVER_PRODUCTS_CTE + """
SELECT product_id, vendor, price, original_price,
       (original_price - price) / original_price * 100 AS discount_pct
FROM silver_products
WHERE price IS NOT NULL AND original_price IS NOT NULL AND original_price > 0
  AND price < original_price"""

CRAWL_PRICE_RANGE_SQL = "WITH " + CRAWL_ROWS_CTE + """
SELECT vendor_product_id, count(*) AS sightings, count(price) AS priced,
       min(price) AS min_price, max(price) AS max_price,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM crawl WHERE vendor_product_id IS NOT NULL GROUP BY 1"""

SEARCH_RESPONSE_ERRORS_SQL = "WITH " + CLASSIFIED_RESPONSES_CTE + """
SELECT vendor, CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date, count(*) AS responses,
       CAST(sum(CASE WHEN outcome = 'failed' THEN 1 ELSE 0 END) AS BIGINT) AS failed,
       CAST(sum(CASE WHEN outcome = 'unreadable' THEN 1 ELSE 0 END) AS BIGINT) AS unreadable,
       CAST(sum(CASE WHEN outcome = 'empty' THEN 1 ELSE 0 END) AS BIGINT) AS empty,
       CAST(sum(CASE WHEN outcome = 'ok' THEN json_array_length(body, '$.data') ELSE 0 END)
            AS BIGINT) AS products
FROM classified GROUP BY 1, 2"""

LISTING = ["title", "price", "original_price", "rating_average", "review_count", "vendor",
           "image_url"]

DIM_PRODUCTS_HISTORY_SQL = "WITH " + CRAWL_ROWS_CTE + f""",
lagged AS (
  SELECT vendor_product_id AS product_id, {', '.join(LISTING)}, fetched_at, response_id, pos,
         row_number() OVER w AS rn, {', '.join(f'lag({c}) OVER w AS p_{c}' for c in LISTING)}
  FROM crawl WHERE vendor_product_id IS NOT NULL
  WINDOW w AS (PARTITION BY vendor_product_id ORDER BY fetched_at, response_id, pos)
),
starts AS (
  SELECT * FROM lagged WHERE rn = 1 OR {' OR '.join(f'{c} IS DISTINCT FROM p_{c}' for c in LISTING)}
),
kept AS (
  SELECT * FROM starts
  QUALIFY row_number() OVER (PARTITION BY product_id, fetched_at
                             ORDER BY response_id DESC, pos DESC) = 1
)
SELECT product_id, {', '.join(LISTING)}, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY product_id ORDER BY fetched_at) AS valid_to,
       lead(fetched_at) OVER (PARTITION BY product_id ORDER BY fetched_at) IS NULL AS is_current
FROM kept"""

_FACT_AND_PRODUCTS = "WITH " + SILVER_AND_FACT_CTE + "," + SILVER_PRODUCTS_CTE

TOP_PRODUCTS_BY_REVENUE_SQL = _FACT_AND_PRODUCTS + """,
per_product AS (
  SELECT product_id, count(*) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
         sum(total_amount) AS revenue
  FROM fact WHERE product_id IS NOT NULL GROUP BY product_id HAVING sum(total_amount) IS NOT NULL
),
ranked AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, product_id ASC) AS rank FROM per_product)
SELECT CAST(r.rank AS INTEGER) AS rank, r.product_id, d.title, r.orders, r.units,
       CAST(r.revenue AS DECIMAL(38,2)) AS revenue
FROM ranked r LEFT JOIN dim_products d ON r.product_id = d.product_id
WHERE r.rank <= 10"""

FACTS_WITHOUT_PRODUCT_SQL = _FACT_AND_PRODUCTS + """
SELECT order_id, product_id FROM fact f
WHERE product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_products d WHERE d.product_id = f.product_id)"""

FACTS_OUTSIDE_CALENDAR_SQL = "WITH " + SILVER_AND_FACT_CTE + """
SELECT order_id, date_key FROM fact
WHERE date_key IS NOT NULL AND (date_key < DATE '2024-01-01' OR date_key > DATE '2025-12-31')"""

VENDOR_REVENUE_SQL = _FACT_AND_PRODUCTS + """
SELECT s.vendor, count(*) AS orders, CAST(sum(f.quantity) AS BIGINT) AS units,
       CAST(sum(f.total_amount) AS DECIMAL(38,2)) AS revenue
FROM fact f LEFT JOIN silver_products s ON s.product_id = f.product_id
GROUP BY s.vendor"""
