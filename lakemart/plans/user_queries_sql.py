"""Reference SQL (DuckDB dialect) for the user queries; see
:mod:`lakemart.plans.order_queries_sql` for the conventions."""

from lakemart.plans.order_queries_sql import SILVER_AND_FACT_CTE, parse_timestamp_sql

PROFILE = ["name", "username", "email", "phone", "gender", "address", "job", "created_at"]


def _desc(cols):
    return ", ".join(f"{c} DESC NULLS LAST" for c in cols)


SILVER_USERS_CTE = f"""
cleaned_users AS (
  SELECT user_id, username, name, lower(email) AS email, phone, address, gender, job,
         {parse_timestamp_sql('created_at')} AS created_at, landed_at, snapshot_file
  FROM user_snapshots
),
silver_users AS (
  SELECT user_id, username, name, email, phone, address, gender, job, created_at
  FROM cleaned_users
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY landed_at DESC, snapshot_file DESC,
      {_desc(['username', 'name', 'email', 'phone', 'address', 'gender', 'job', 'created_at'])}) = 1
),
dim_users AS (
  SELECT user_id, name, username, email, phone, gender, address, job, created_at FROM silver_users
)"""

SILVER_USERS_SQL = "WITH " + SILVER_USERS_CTE + "\nSELECT * FROM silver_users"

DIM_USERS_SQL = "WITH " + SILVER_USERS_CTE + "\nSELECT * FROM dim_users"

USER_EMAIL_CONFLICTS_SQL = "WITH " + SILVER_USERS_CTE + """
SELECT email, count(DISTINCT user_id) AS users, list_sort(list(DISTINCT user_id)) AS user_ids
FROM dim_users WHERE user_id IS NOT NULL AND email IS NOT NULL
GROUP BY email HAVING count(DISTINCT user_id) >= 2"""

SNAPSHOT_SUMMARY_SQL = """
WITH distinct_rows AS (
  SELECT user_id, name, username, email, phone, gender, address, job, created_at,
         snapshot_file, landed_at, count(*) AS n
  FROM user_snapshots GROUP BY ALL
)
SELECT snapshot_file, max(landed_at) AS landed_at, CAST(sum(n) AS BIGINT) AS rows,
       count(DISTINCT user_id) AS distinct_users,
       CAST(coalesce(sum(CASE WHEN user_id IS NULL THEN n END), 0) AS BIGINT) AS null_ids,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows
FROM distinct_rows GROUP BY snapshot_file"""

PER_USER_SNAPSHOT_CTE = f"""
per_snapshot AS (
  SELECT user_id, snapshot_file,
         max(landed_at) OVER (PARTITION BY user_id, snapshot_file) AS landed_at,
         {', '.join(PROFILE)}
  FROM user_snapshots WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, snapshot_file ORDER BY {_desc(PROFILE)}) = 1
)"""


def _lagged(source: str, cols: list[str]) -> str:
    lags = ", ".join(f"lag({c}) OVER w AS p_{c}" for c in cols)
    return (f"SELECT *, row_number() OVER w AS rn, {lags} FROM {source} "
            f"WINDOW w AS (PARTITION BY user_id ORDER BY landed_at, snapshot_file)")


USER_SNAPSHOT_CHANGES_SQL = "WITH " + PER_USER_SNAPSHOT_CTE + f""",
lagged AS ({_lagged('per_snapshot', PROFILE)}),
diffs AS (
  SELECT user_id, snapshot_file, landed_at, rn,
         list_filter([{', '.join(f"CASE WHEN {c} IS DISTINCT FROM p_{c} THEN '{c}' END" for c in PROFILE)}],
                     lambda x: x IS NOT NULL) AS changed
  FROM lagged
)
SELECT user_id, snapshot_file, landed_at, changed FROM diffs WHERE rn > 1 AND len(changed) > 0"""

DIM_PROFILE = ["name", "username", "email", "phone", "gender", "address", "job", "created_at"]

DIM_USERS_HISTORY_SQL = "WITH " + PER_USER_SNAPSHOT_CTE + f""",
cleaned AS (
  SELECT user_id, snapshot_file, landed_at, name, username, lower(email) AS email, phone,
         gender, address, job, {parse_timestamp_sql('created_at')} AS created_at
  FROM per_snapshot
),
lagged AS ({_lagged('cleaned', DIM_PROFILE)}),
starts AS (
  SELECT * FROM lagged
  WHERE rn = 1 OR {' OR '.join(f'{c} IS DISTINCT FROM p_{c}' for c in DIM_PROFILE)}
),
kept AS (
  SELECT * FROM starts
  QUALIFY row_number() OVER (PARTITION BY user_id, landed_at ORDER BY snapshot_file DESC) = 1
)
SELECT user_id, {', '.join(DIM_PROFILE)}, landed_at AS valid_from,
       lead(landed_at) OVER (PARTITION BY user_id ORDER BY landed_at) AS valid_to,
       lead(landed_at) OVER (PARTITION BY user_id ORDER BY landed_at) IS NULL AS is_current
FROM kept"""

_FACT_AND_USERS = "WITH " + SILVER_AND_FACT_CTE + "," + SILVER_USERS_CTE

REVENUE_BY_JOB_SQL = _FACT_AND_USERS + """
SELECT d.job, count(*) AS orders, CAST(sum(f.total_amount) AS DECIMAL(38,2)) AS revenue
FROM fact f LEFT JOIN (SELECT * FROM dim_users WHERE user_id IS NOT NULL) d ON f.user_id = d.user_id
GROUP BY d.job"""

TOP_BUYERS_SQL = _FACT_AND_USERS + """,
per_user AS (
  SELECT user_id, count(*) AS orders, sum(total_amount) AS spend
  FROM fact WHERE user_id IS NOT NULL GROUP BY user_id HAVING sum(total_amount) IS NOT NULL
),
ranked AS (SELECT *, row_number() OVER (ORDER BY spend DESC, user_id ASC) AS rank FROM per_user)
SELECT CAST(r.rank AS INTEGER) AS rank, r.user_id, d.username, r.orders,
       CAST(r.spend AS DECIMAL(38,2)) AS spend
FROM ranked r LEFT JOIN (SELECT * FROM dim_users WHERE user_id IS NOT NULL) d ON r.user_id = d.user_id
WHERE r.rank <= 10"""

FACTS_WITHOUT_USER_SQL = _FACT_AND_USERS + """
SELECT order_id, user_id FROM fact f
WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_users d WHERE d.user_id = f.user_id)"""
