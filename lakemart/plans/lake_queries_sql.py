"""Reference SQL (DuckDB dialect) for the lake jobs whose stored result is
fixed by the input tables; see :mod:`lakemart.plans.order_queries_sql`."""

from lakemart.plans.order_queries_sql import (
    CORRUPT_ORDER_LINES_SQL,
    DAILY_REVENUE_SQL,
    FACT_ORDERS_SQL,
    SILVER_AND_FACT_CTE,
    SILVER_ORDERS_SQL,
)
from lakemart.plans.price_queries_sql import CLASSIFIED_CHECKS_CTE, PRICE_TRACKER_LANDING_SQL
from lakemart.plans.product_queries_sql import (
    CRAWL_PRODUCTS_LANDING_SQL,
    DIM_PRODUCTS_SQL,
    SILVER_PRODUCTS_CTE,
    SILVER_PRODUCTS_SQL,
)
from lakemart.plans.user_queries_sql import DIM_USERS_SQL, SILVER_USERS_CTE, SILVER_USERS_SQL

STREAM_LAND_ORDERS_SQL = """
SELECT value, CAST(timezone('UTC', now()) AS DATE) AS dt FROM order_messages"""

LAND_USER_SNAPSHOTS_SQL = """
SELECT user_id, name, username, email, phone, gender, address, job, created_at, snapshot_file
FROM user_snapshots"""

SILVER_ORDERS_UPSERT_SQL = SILVER_ORDERS_SQL
SILVER_PRODUCTS_UPSERT_SQL = SILVER_PRODUCTS_SQL
SILVER_USERS_UPSERT_SQL = SILVER_USERS_SQL
STREAM_ORDER_QUARANTINE_SQL = CORRUPT_ORDER_LINES_SQL
STREAM_ORDER_REVENUE_SQL = DAILY_REVENUE_SQL

# Row counts of every stored layer table of a refreshed lake: bronze holds
# every non-blank landed line, every snapshot element and every crawled
# product row; silver and gold hold one row per key.
LAYER_COUNTS_CTE = ("WITH " + SILVER_AND_FACT_CTE + "," + SILVER_USERS_CTE + ","
                    + SILVER_PRODUCTS_CTE + """,
counts AS (
  SELECT 'bronze' AS layer, 'order_events' AS table_name,
         (SELECT count(*) FROM order_messages
          WHERE value IS NOT NULL AND NOT regexp_full_match(value, '\\s*')) AS rows
  UNION ALL SELECT 'bronze', 'users', (SELECT count(*) FROM user_snapshots)
  UNION ALL SELECT 'bronze', 'products', (SELECT count(*) FROM crawl)
  UNION ALL SELECT 'silver', 'orders', (SELECT count(*) FROM silver)
  UNION ALL SELECT 'silver', 'users', (SELECT count(*) FROM silver_users)
  UNION ALL SELECT 'silver', 'products', (SELECT count(*) FROM silver_products)
  UNION ALL SELECT 'gold', 'dim_date', 731
  UNION ALL SELECT 'gold', 'dim_products', (SELECT count(*) FROM dim_products)
  UNION ALL SELECT 'gold', 'dim_users', (SELECT count(*) FROM dim_users)
  UNION ALL SELECT 'gold', 'fact_orders', (SELECT count(*) FROM fact)
)""")

LAKE_REFRESH_SQL = LAYER_COUNTS_CTE + """
SELECT layer, table_name, CAST(rows AS BIGINT) AS rows FROM counts"""

RAW_TO_BRONZE_SQL = LAYER_COUNTS_CTE + """
SELECT table_name AS data_source, 'written' AS status, CAST(rows AS BIGINT) AS rows_written
FROM counts WHERE layer = 'bronze'"""

BRONZE_TO_SILVER_SQL = LAYER_COUNTS_CTE + """
SELECT table_name, 'written' AS status, CAST(rows AS BIGINT) AS rows
FROM counts WHERE layer = 'silver'"""

SILVER_TO_GOLD_SQL = LAYER_COUNTS_CTE + """
SELECT table_name, 'written' AS status, CAST(rows AS BIGINT) AS rows
FROM counts WHERE layer = 'gold'"""

__all__ = [
    "BRONZE_TO_SILVER_SQL", "LAKE_REFRESH_SQL", "RAW_TO_BRONZE_SQL", "SILVER_TO_GOLD_SQL",
    "CORRUPT_ORDER_LINES_SQL", "CRAWL_PRODUCTS_LANDING_SQL", "DIM_PRODUCTS_SQL",
    "DIM_USERS_SQL", "FACT_ORDERS_SQL", "LAND_USER_SNAPSHOTS_SQL",
    "PRICE_TRACKER_LANDING_SQL", "SILVER_ORDERS_SQL", "SILVER_ORDERS_UPSERT_SQL",
    "SILVER_PRODUCTS_SQL", "SILVER_PRODUCTS_UPSERT_SQL", "SILVER_USERS_SQL",
    "SILVER_USERS_UPSERT_SQL", "STREAM_LAND_ORDERS_SQL", "STREAM_ORDER_QUARANTINE_SQL",
    "STREAM_ORDER_REVENUE_SQL",
]

# The data columns of the bronze tables (lineage columns are per run and are
# checked on their own): bronze orders hold every non-blank message decoded,
# bronze users every snapshot element, bronze products every crawled row.
BRONZE_ORDER_EVENTS_DATA_SQL = "WITH " + SILVER_AND_FACT_CTE + """
SELECT order_id, user_id, product_id, price, quantity, created_at,
       CASE WHEN NOT is_object THEN value END AS _corrupt_record
FROM fields WHERE value IS NOT NULL AND NOT regexp_full_match(value, '\\s*')"""

BRONZE_USERS_DATA_SQL = """
SELECT user_id, name, username, email, phone, gender, address, job, created_at
FROM user_snapshots"""

BRONZE_PRODUCTS_DATA_SQL = "WITH " + SILVER_PRODUCTS_CTE + """
SELECT vendor, vendor_product_id, title, price, original_price, rating_average, review_count,
       image_url FROM crawl"""

PRICE_HISTORY_SQL = ("WITH " + CLASSIFIED_CHECKS_CTE.strip() + "," + SILVER_PRODUCTS_CTE + """
SELECT p.vendor, p.vendor_product_id, p.polled_at, p.price, s.title
FROM per_poll p LEFT JOIN silver_products s ON s.product_id = p.vendor_product_id""")

# Rows that any number of loads in any order must leave in the warehouse.
WAREHOUSE_LOAD_SQL = f"""
WITH facts AS ({FACT_ORDERS_SQL})
SELECT 'fact_orders' AS table_name, date_key, count(*) AS rows,
       CAST(sum(total_amount) AS DECIMAL(38,2)) AS total FROM facts GROUP BY date_key
UNION ALL SELECT 'dim_date', NULL, DATE '2025-12-31' - DATE '2024-01-01' + 1, NULL
UNION ALL SELECT 'dim_products', NULL, (SELECT count(*) FROM ({DIM_PRODUCTS_SQL})), NULL
UNION ALL SELECT 'dim_users', NULL, (SELECT count(*) FROM ({DIM_USERS_SQL})), NULL"""
