"""Reference SQL (DuckDB dialect) for the operational-store load report."""

OPERATIONAL_LOAD_SQL = """
WITH u AS (SELECT user_id, count(*) OVER (PARTITION BY user_id) AS n FROM db_users),
p AS (SELECT product_id, count(*) OVER (PARTITION BY product_id) AS n FROM db_products),
c AS (SELECT cart_id, user_id, product_id, count(*) OVER (PARTITION BY cart_id) AS n FROM db_carts),
good_users AS (SELECT user_id FROM u WHERE user_id IS NOT NULL AND n = 1),
good_products AS (SELECT product_id FROM p WHERE product_id IS NOT NULL AND n = 1),
good_carts AS (
  SELECT * FROM c
  WHERE cart_id IS NOT NULL AND n = 1
    AND (user_id IS NULL OR user_id IN (SELECT user_id FROM good_users))
    AND (product_id IS NULL OR product_id IN (SELECT product_id FROM good_products))
)
SELECT 'users' AS table_name, (SELECT count(*) FROM good_users) AS rows_written,
       (SELECT count(*) FROM db_users) - (SELECT count(*) FROM good_users) AS rows_rejected
UNION ALL
SELECT 'products', (SELECT count(*) FROM good_products),
       (SELECT count(*) FROM db_products) - (SELECT count(*) FROM good_products)
UNION ALL
SELECT 'carts', (SELECT count(*) FROM good_carts),
       (SELECT count(*) FROM db_carts) - (SELECT count(*) FROM good_carts)"""
