"""Reference SQL (DuckDB dialect) for the price-poll queries; see
:mod:`lakemart.plans.order_queries_sql` for the conventions."""

from lakemart.plans.product_queries_sql import SILVER_PRODUCTS_CTE

CLASSIFIED_CHECKS_CTE = """
checks AS (
  SELECT *,
    coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS is_obj
  FROM price_checks
),
classified_checks AS (
  SELECT *,
    CASE WHEN status IS NULL OR status <> 200 OR body IS NULL OR NOT is_obj THEN 'failed'
         WHEN TRY_CAST(json_extract_string(body, '$.price') AS DOUBLE) IS NULL THEN 'no_price'
         ELSE 'priced' END AS outcome,
    TRY_CAST(json_extract_string(body, '$.price') AS DOUBLE) AS body_price
  FROM checks
),
price_rows AS (
  SELECT polled_at AS "timestamp", vendor, vendor_product_id, body_price AS price
  FROM classified_checks WHERE outcome = 'priced'
),
per_poll AS (
  SELECT vendor, vendor_product_id, "timestamp" AS polled_at, max(price) AS price
  FROM price_rows GROUP BY 1, 2, 3
),
latest AS (
  SELECT vendor, vendor_product_id, max(polled_at) AS polled_at, max_by(price, polled_at) AS price,
         count(*) AS polls
  FROM per_poll GROUP BY 1, 2
)"""

PRICE_TRACKER_LANDING_SQL = "WITH " + CLASSIFIED_CHECKS_CTE + "\nSELECT * FROM price_rows"

LATEST_POLLED_PRICE_SQL = "WITH " + CLASSIFIED_CHECKS_CTE + "\nSELECT * FROM latest"

PRICE_CHANGES_SQL = "WITH " + CLASSIFIED_CHECKS_CTE + """,
lagged AS (
  SELECT *, lag(polled_at) OVER w AS previous_polled_at, lag(price) OVER w AS previous_price
  FROM per_poll WINDOW w AS (PARTITION BY vendor, vendor_product_id ORDER BY polled_at)
)
SELECT vendor, vendor_product_id, polled_at, price, previous_polled_at, previous_price,
       price - previous_price AS change
FROM lagged WHERE previous_polled_at IS NOT NULL AND price <> previous_price"""

POLL_FAILURE_RATE_SQL = "WITH " + CLASSIFIED_CHECKS_CTE + """
SELECT polled_at, count(*) AS checks,
       CAST(sum(CASE WHEN outcome = 'failed' THEN 1 ELSE 0 END) AS BIGINT) AS failed,
       CAST(sum(CASE WHEN outcome = 'no_price' THEN 1 ELSE 0 END) AS BIGINT) AS no_price,
       CAST(sum(CASE WHEN outcome = 'priced' THEN 1 ELSE 0 END) AS BIGINT) AS priced
FROM classified_checks GROUP BY polled_at"""

PRICE_VS_CATALOG_SQL = "WITH " + CLASSIFIED_CHECKS_CTE + "," + SILVER_PRODUCTS_CTE + """
SELECT l.vendor, l.vendor_product_id, l.polled_at, l.price AS polled_price,
       s.price AS listed_price, l.price - s.price AS difference
FROM latest l LEFT JOIN silver_products s ON s.product_id = l.vendor_product_id"""
