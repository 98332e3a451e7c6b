"""Reference SQL (DuckDB dialect) for the order queries.

Each constant states in plain SQL what the matching function in
:mod:`lakemart.plans.order_queries` returns, over views named after the
input tables. The tests run both and compare the rows. The SQL is written
for clarity, not speed: it decodes JSON text with DuckDB's JSON functions and
picks survivors with ``row_number``.
"""

# ISO-8601 event time: date, optional time after T or space, optional
# fraction, optional Z or +HH:MM / -HH:MM offset (RE2 syntax).
ISO_TIMESTAMP = r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?))?(Z|[+-]\d{2}:\d{2})?$"


def parse_timestamp_sql(column: str) -> str:
    """SQL expression parsing ISO-8601 text as a UTC instant, else NULL."""
    pattern = f"'{ISO_TIMESTAMP}'"
    return (
        f"CASE WHEN regexp_full_match({column}, {pattern}) THEN TRY_CAST("
        f"regexp_extract({column}, {pattern}, 1) || 'T' || "
        f"coalesce(nullif(regexp_extract({column}, {pattern}, 2), ''), '00:00:00') || "
        f"coalesce(nullif(regexp_extract({column}, {pattern}, 3), ''), 'Z') AS TIMESTAMPTZ) END"
    )


# Messages with their decoded order fields.
DECODED_MESSAGES_CTE = f"""
decoded AS (
  SELECT kafka_partition, kafka_offset, broker_time, value,
         coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false)
           AS is_object
  FROM order_messages
),
fields AS (
  SELECT d.*,
    CASE WHEN is_object THEN json_extract_string(value, '$.order_id') END AS order_id,
    CASE WHEN is_object THEN TRY_CAST(json_extract_string(value, '$.user_id') AS BIGINT) END AS user_id,
    CASE WHEN is_object THEN TRY_CAST(json_extract_string(value, '$.product_id') AS BIGINT) END AS product_id,
    CASE WHEN is_object THEN TRY_CAST(json_extract_string(value, '$.price') AS DOUBLE) END AS price,
    CASE WHEN is_object THEN TRY_CAST(json_extract_string(value, '$.quantity') AS BIGINT) END AS quantity,
    CASE WHEN is_object THEN json_extract_string(value, '$.created_at') END AS created_at
  FROM decoded d
),
timed AS (
  SELECT f.*, {parse_timestamp_sql('created_at')} AS parsed_time FROM fields f
)"""

# Silver orders (latest message per order id) and the fact.
SILVER_AND_FACT_CTE = DECODED_MESSAGES_CTE + """,
typed AS (
  SELECT order_id, CAST(user_id AS VARCHAR) AS user_id, CAST(product_id AS VARCHAR) AS product_id,
         TRY_CAST(price AS DECIMAL(18,2)) AS price, TRY_CAST(quantity AS INTEGER) AS quantity,
         parsed_time AS order_time, broker_time, kafka_partition, kafka_offset
  FROM timed WHERE is_object AND order_id IS NOT NULL
),
silver AS (
  SELECT order_id, user_id, product_id, price, quantity, order_time,
         CAST(timezone('UTC', order_time) AS DATE) AS order_date, broker_time
  FROM typed
  QUALIFY row_number() OVER (PARTITION BY order_id
                             ORDER BY broker_time DESC, kafka_partition DESC, kafka_offset DESC) = 1
),
fact AS (
  SELECT order_id, user_id, product_id, order_date AS date_key, order_time, quantity, price,
         CAST(price * quantity AS DECIMAL(29,2)) AS total_amount
  FROM silver
)"""

SILVER_ORDERS_SQL = "WITH " + SILVER_AND_FACT_CTE + """
SELECT order_id, user_id, product_id, price, quantity, order_time, order_date FROM silver"""

FACT_ORDERS_SQL = "WITH " + SILVER_AND_FACT_CTE + """
SELECT * FROM fact"""

DAILY_REVENUE_SQL = "WITH " + SILVER_AND_FACT_CTE + """
SELECT date_key, CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue FROM fact GROUP BY date_key"""

ORDER_COUNT_SQL = "WITH " + SILVER_AND_FACT_CTE + """
SELECT count(*) AS order_count FROM fact"""

REVENUE_FIRST_DAYS_SQL = "WITH " + SILVER_AND_FACT_CTE + """
SELECT date_key, CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue FROM fact
GROUP BY date_key ORDER BY date_key ASC NULLS FIRST LIMIT 5"""

PREVIEW_ORDERS_SQL = "WITH " + SILVER_AND_FACT_CTE + """
SELECT * FROM fact ORDER BY order_id LIMIT 5"""

MONTHLY_REVENUE_SQL = "WITH " + SILVER_AND_FACT_CTE + """
SELECT CAST(year(date_key) AS INTEGER) AS year, CAST(month(date_key) AS INTEGER) AS month,
       count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue
FROM fact WHERE date_key IS NOT NULL GROUP BY 1, 2"""

REVENUE_BY_WEEKDAY_SQL = "WITH " + SILVER_AND_FACT_CTE + """
SELECT CAST(dayofweek(date_key) + 1 AS INTEGER) AS day_of_week, strftime(min(date_key), '%a') AS day_name,
       count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue
FROM fact WHERE date_key IS NOT NULL GROUP BY 1"""

PRODUCT_DAILY_SALES_SQL = "WITH " + SILVER_AND_FACT_CTE + """
SELECT product_id, date_key, count(*) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue
FROM fact WHERE product_id IS NOT NULL GROUP BY 1, 2"""

PRODUCT_SALES_SUMMARY_SQL = "WITH " + SILVER_AND_FACT_CTE + """
SELECT product_id, count(*) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue,
       min(date_key) AS first_date, max(date_key) AS last_date
FROM fact WHERE product_id IS NOT NULL GROUP BY 1"""

USER_ORDER_SUMMARY_SQL = "WITH " + SILVER_AND_FACT_CTE + """
SELECT user_id, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(38,2)) AS spend,
       min(order_time) AS first_order_time, max(order_time) AS last_order_time
FROM fact WHERE user_id IS NOT NULL GROUP BY 1"""

LATE_ORDERS_SQL = "WITH " + SILVER_AND_FACT_CTE + """
SELECT order_date, count(*) AS orders,
       CAST(sum(CASE WHEN CAST(timezone('UTC', broker_time) AS DATE) > order_date THEN 1 ELSE 0 END)
            AS BIGINT) AS late,
       max((epoch_us(broker_time) - epoch_us(order_time)) / 3600000000.0) AS max_delay_hours
FROM silver WHERE order_date IS NOT NULL GROUP BY 1"""

MESSAGE_VOLUME_BY_DAY_SQL = "WITH " + DECODED_MESSAGES_CTE + """
SELECT CAST(timezone('UTC', broker_time) AS DATE) AS arrival_date, count(*) AS messages,
       CAST(sum(CASE WHEN is_object THEN 0 ELSE 1 END) AS BIGINT) AS corrupt,
       CAST(sum(strlen(value)) AS BIGINT) AS bytes,
       count(DISTINCT CASE WHEN is_object THEN order_id END) AS distinct_orders
FROM fields GROUP BY 1"""

ORDER_KEY_REPORT_SQL = "WITH " + DECODED_MESSAGES_CTE + """,
good AS (SELECT * FROM fields WHERE is_object),
versions AS (
  SELECT order_id, count(*) AS n, min(broker_time) AS first_seen, max(broker_time) AS last_seen
  FROM good GROUP BY order_id, user_id, product_id, price, quantity, created_at
)
SELECT order_id, CAST(sum(n) AS BIGINT) AS messages, count(*) AS versions,
       min(first_seen) AS first_seen, max(last_seen) AS last_seen
FROM versions GROUP BY order_id
HAVING order_id IS NULL OR sum(n) > 1"""

CORRUPT_ORDER_LINES_SQL = "WITH " + DECODED_MESSAGES_CTE + """
SELECT kafka_partition, kafka_offset, broker_time,
       CASE WHEN NOT is_object THEN 'not_object'
            WHEN order_id IS NULL THEN 'missing_order_id'
            WHEN price IS NULL THEN 'bad_price'
            WHEN parsed_time IS NULL THEN 'bad_created_at' END AS reason,
       value
FROM timed
WHERE NOT is_object OR order_id IS NULL OR price IS NULL OR parsed_time IS NULL"""

REVENUE_RECONCILIATION_SQL = "WITH " + SILVER_AND_FACT_CTE + """,
daily AS (SELECT date_key, sum(total_amount) AS revenue FROM fact GROUP BY date_key)
SELECT (SELECT count(*) FROM order_messages) AS messages,
       (SELECT CAST(sum(CASE WHEN is_object THEN 0 ELSE 1 END) AS BIGINT) FROM decoded) AS corrupt,
       (SELECT count(*) FROM silver) AS silver_orders,
       (SELECT count(*) FROM fact) AS fact_rows,
       (SELECT CAST(sum(total_amount) AS DECIMAL(38,2)) FROM fact) AS fact_total,
       (SELECT CAST(sum(revenue) AS DECIMAL(38,2)) FROM daily) AS revenue_total,
       (SELECT count(*) FROM silver) = (SELECT count(*) FROM fact)
         AND (SELECT sum(total_amount) FROM fact) IS NOT DISTINCT FROM (SELECT sum(revenue) FROM daily)
         AS balanced"""

REPEAT_BUYERS_SQL = "WITH " + SILVER_AND_FACT_CTE + """,
days AS (SELECT DISTINCT user_id, date_key FROM fact
         WHERE user_id IS NOT NULL AND date_key IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY date_key) AS rn FROM days)
SELECT user_id, count(*) AS order_days, min(date_key) AS first_date,
       min(CASE WHEN rn = 2 THEN date_key END) AS second_date,
       CAST(datediff('day', min(date_key), min(CASE WHEN rn = 2 THEN date_key END)) AS INTEGER)
         AS days_to_second
FROM ranked GROUP BY user_id HAVING count(*) >= 2"""

HOURLY_ORDER_PROFILE_SQL = "WITH " + SILVER_AND_FACT_CTE + """
SELECT CAST(dayofweek(timezone('UTC', order_time)) + 1 AS INTEGER) AS day_of_week,
       CAST(hour(timezone('UTC', order_time)) AS INTEGER) AS hour,
       count(*) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue
FROM fact WHERE order_time IS NOT NULL GROUP BY 1, 2"""
