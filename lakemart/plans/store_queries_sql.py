"""Reference SQL (DuckDB dialect) for the operational-store checks."""

CHECK_PRIMARY_KEY_SQL = """
SELECT 'db_users' AS table_name, user_id AS key_value, count(*) AS row_count FROM db_users
GROUP BY user_id HAVING user_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'db_products', product_id, count(*) FROM db_products
GROUP BY product_id HAVING product_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'db_carts', cart_id, count(*) FROM db_carts
GROUP BY cart_id HAVING cart_id IS NULL OR count(*) > 1"""

CHECK_FOREIGN_KEY_SQL = """
SELECT cart_id, user_id, product_id, 'user' AS missing FROM db_carts c
WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM db_users u WHERE u.user_id = c.user_id)
UNION ALL
SELECT cart_id, user_id, product_id, 'product' FROM db_carts c
WHERE product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM db_products p WHERE p.product_id = c.product_id)"""

CART_ACTIVITY_BY_DAY_SQL = """
SELECT CAST(timezone('UTC', added_at) AS DATE) AS added_date, count(*) AS cart_rows,
       count(DISTINCT cart_id) AS carts, CAST(sum(qty) AS BIGINT) AS qty_total
FROM db_carts GROUP BY 1"""
