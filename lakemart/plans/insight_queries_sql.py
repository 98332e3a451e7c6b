"""Reference SQL (DuckDB dialect) for :mod:`lakemart.plans.insight_queries`."""

from lakemart.plans.order_queries_sql import FACT_ORDERS_SQL, SILVER_ORDERS_SQL
from lakemart.plans.product_queries_sql import DIM_PRODUCTS_HISTORY_SQL, SILVER_PRODUCTS_SQL
from lakemart.plans.user_queries_sql import DIM_USERS_HISTORY_SQL, SILVER_USERS_SQL

FACT_ORDERS_POINT_IN_TIME_SQL = f"""
SELECT f.order_id, f.user_id, f.product_id, f.date_key, f.order_time, f.quantity, f.total_amount,
       u.valid_from AS user_valid_from, u.job, u.address,
       p.valid_from AS product_valid_from, p.title, p.vendor, p.price AS listed_price
FROM ({FACT_ORDERS_SQL}) f
LEFT JOIN ({DIM_USERS_HISTORY_SQL}) u ON u.user_id = f.user_id AND u.valid_from <= f.order_time
  AND (u.valid_to IS NULL OR u.valid_to > f.order_time)
LEFT JOIN ({DIM_PRODUCTS_HISTORY_SQL}) p ON p.product_id = f.product_id
  AND p.valid_from <= f.order_time AND (p.valid_to IS NULL OR p.valid_to > f.order_time)"""

CART_OUTCOMES_SQL = f"""
WITH facts AS MATERIALIZED ({FACT_ORDERS_SQL}),
carts AS (SELECT row_number() OVER () AS n, * FROM db_carts),
next_order AS (
  SELECT c.n, min(f.order_time) AS t FROM carts c
  JOIN facts f ON f.user_id = CAST(c.user_id AS VARCHAR) AND f.order_time >= c.added_at GROUP BY c.n
),
purchase AS (
  SELECT c.n, min(f.order_time) AS t FROM carts c
  JOIN db_products p ON p.product_id = c.product_id
  JOIN facts f ON f.user_id = CAST(c.user_id AS VARCHAR) AND f.product_id = p.vendor_product_id
   AND f.order_time >= c.added_at GROUP BY c.n
)
SELECT c.cart_id, c.user_id, c.product_id, c.added_at, o.t AS next_order_time, p.t AS purchase_time
FROM carts c LEFT JOIN next_order o ON o.n = c.n LEFT JOIN purchase p ON p.n = c.n"""

BUYER_COHORT_RETENTION_SQL = f"""
WITH facts AS MATERIALIZED (
  SELECT user_id, date_trunc('month', date_key)::DATE AS month, total_amount
  FROM ({FACT_ORDERS_SQL}) WHERE user_id IS NOT NULL AND date_key IS NOT NULL
),
cohorts AS (SELECT user_id, min(month) AS cohort_month FROM facts GROUP BY user_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INT) AS months_since,
       any_value(cohort_size) AS cohort_size, count(DISTINCT user_id) AS buyers,
       count(DISTINCT user_id) / any_value(cohort_size) AS retention,
       CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue
FROM facts JOIN cohorts USING (user_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month"""

FEED_FIELD_REPORT_SQL = """
WITH records AS MATERIALIZED (
  SELECT 'orders' AS feed, value AS record, broker_time AS seen_at FROM order_messages
  UNION ALL
  SELECT 'prices', body, polled_at FROM price_checks WHERE status = 200
  UNION ALL
  SELECT 'products', CAST(unnest(
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                 AND json_type(body, '$.data') = 'ARRAY'
                THEN json_extract(body, '$.data[*]') END) AS VARCHAR), fetched_at
  FROM search_responses WHERE status = 200
),
objects AS (
  SELECT row_number() OVER () AS n, * FROM records
  WHERE CASE WHEN json_valid(record) THEN json_type(record) = 'OBJECT' END
),
fields AS (
  SELECT n, feed, seen_at, key AS field, last(type ORDER BY e.id) AS kind
  FROM objects, json_each(record) e GROUP BY n, feed, seen_at, key
)
SELECT feed, field,
       CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'decimal'
            WHEN 'UBIGINT' THEN 'integer' WHEN 'BIGINT' THEN 'integer' ELSE lower(kind) END AS type,
       count(*) AS records, min(seen_at) AS first_seen, max(seen_at) AS last_seen
FROM fields GROUP BY ALL"""

# Columns with numbers and with times; all others are text.
_NUMBERS = ["price", "quantity", "original_price", "rating_average", "review_count"]
_TIMES = ["order_time", "order_date", "created_at"]


def _profile(table: str, sql: str, columns: str) -> str:
    parts = []
    for column in columns.split():
        number = f"CAST({column} AS DOUBLE)" if column in _NUMBERS else "CAST(NULL AS DOUBLE)"
        time = (f"CAST({column} AS TIMESTAMPTZ)" if column in _TIMES
                else "CAST(NULL AS TIMESTAMPTZ)")
        parts.append(f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows,
       count(*) - count({column}) AS nulls, count(DISTINCT {column}) AS distinct_values,
       min({number}) AS min_number, max({number}) AS max_number,
       min({time}) AS min_time, max({time}) AS max_time FROM ({sql})""")
    return " UNION ALL ".join(parts)


SILVER_COLUMN_PROFILE_SQL = " UNION ALL ".join([
    _profile("orders", SILVER_ORDERS_SQL,
             "order_id user_id product_id price quantity order_time order_date"),
    _profile("users", SILVER_USERS_SQL,
             "user_id username name email phone address gender job created_at"),
    _profile("products", SILVER_PRODUCTS_SQL,
             "product_id title price original_price rating_average review_count vendor image_url "
             "category")])
