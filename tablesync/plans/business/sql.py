"""Reference SQL (DuckDB) that gives the tests the expected results of the business queries."""

MERGE_KEY_CHECK = """
SELECT l_orderkey, l_linenumber, count(*) AS row_count, count(DISTINCT l) AS distinct_rows,
       CASE WHEN l_orderkey IS NULL OR l_linenumber IS NULL THEN 'null_key'
            WHEN distinct_rows > 1 THEN 'conflict' WHEN row_count > 1 THEN 'repeat' END AS problem
FROM lineitem l GROUP BY l_orderkey, l_linenumber HAVING problem IS NOT NULL"""

# The customer dimension without its surrogate key, which only has to be unique.
PRIORITY_VERSIONS = """
WITH loads AS (
    SELECT *, o_orderdate::DATE AS day FROM orders
    WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY o_custkey, day ORDER BY o_orderkey DESC) = 1),
streaks AS (
    SELECT *, row_number() OVER (PARTITION BY o_custkey ORDER BY day)
            - row_number() OVER (PARTITION BY o_custkey, o_orderpriority ORDER BY day) AS streak
    FROM loads),
versions AS (
    SELECT o_custkey, o_orderpriority, min(day) AS row_effective_date,
           last(o_orderstatus ORDER BY day) AS o_orderstatus
    FROM streaks GROUP BY o_custkey, o_orderpriority, streak)
SELECT o_custkey, row_effective_date,
       lead(row_effective_date, 1, DATE '9999-12-31')
           OVER (PARTITION BY o_custkey ORDER BY row_effective_date) AS row_expiration_date,
       if(row_expiration_date = DATE '9999-12-31', 'Y', 'N') AS row_is_current,
       o_orderpriority, o_orderstatus
FROM versions"""
