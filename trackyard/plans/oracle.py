"""DuckDB SQL that states what some queries return, over the tables registered as views.

These texts are an independent statement of each query's result, used by the
tests to check the Spark plans. Only queries whose result plain SQL can state
have an entry; those that decode JSON are checked against hand-built rows and
a sequential model instead.
"""

# One row per distinct log position; redeliveries are identical rows.
READ_LOG = """
SELECT DISTINCT topic, "partition", "offset", log_ts, value
FROM track_log
"""

# Lineage string of every distinct position.
ADD_SOURCE_POS = """
SELECT DISTINCT "partition", "offset",
       CAST("partition" AS VARCHAR) || '_' || CAST("offset" AS VARCHAR) AS source_pos
FROM track_log
"""

# Per partition: rows, positions, redeliveries and producer retries of an earlier payload.
DUPLICATE_DELIVERY_REPORT = """
WITH pos AS (
  SELECT DISTINCT topic, "partition", "offset", log_ts, value FROM track_log
), firsts AS (
  SELECT value, MIN((log_ts, "partition", "offset")) AS first_ord
  FROM pos WHERE value IS NOT NULL GROUP BY value
), retries AS (
  SELECT p."partition", COUNT(*) AS n_retries
  FROM pos p JOIN firsts f ON p.value = f.value
  WHERE (p.log_ts, p."partition", p."offset") > f.first_ord
  GROUP BY p."partition"
), per_part AS (
  SELECT "partition", COUNT(*) AS n_rows, COUNT(DISTINCT "offset") AS n_positions,
         MIN("offset") AS min_offset, MAX("offset") AS max_offset
  FROM track_log GROUP BY "partition"
)
SELECT a."partition", a.n_rows, a.n_positions, a.n_rows - a.n_positions AS n_redelivered,
       COALESCE(r.n_retries, 0) AS n_retries, a.min_offset, a.max_offset
FROM per_part a LEFT JOIN retries r ON a."partition" = r."partition"
"""

# Per partition: committed offset, log end, pending positions and the oldest pending time.
PARTITION_BACKLOG = """
WITH pos AS (
  SELECT DISTINCT topic, "partition", "offset", log_ts FROM track_log
), c AS (
  SELECT DISTINCT topic, "partition", committed_offset, committed_at FROM log_commits
)
SELECT p.topic, p."partition", ANY_VALUE(c.committed_offset) AS committed_offset, MAX(p."offset") AS max_offset,
       COUNT(*) FILTER (WHERE c.committed_offset IS NULL OR p."offset" > c.committed_offset) AS backlog,
       MIN(p.log_ts) FILTER (WHERE c.committed_offset IS NULL OR p."offset" > c.committed_offset) AS oldest_pending_ts,
       ANY_VALUE(c.committed_at) AS committed_at
FROM pos p LEFT JOIN c ON p.topic = c.topic AND p."partition" = c."partition"
GROUP BY p.topic, p."partition"
"""

# Declared columns of both tables for every tracked project; key columns are not nullable.
CREATE_TABLES = """
SELECT p.project_id, c.table_name, c.column_name, c.data_type, c.ordinal, NOT c.in_key AS nullable
FROM tracked_projects p, column_catalog c
"""

ORACLE_SQL: dict[str, str] = {
    "read_log": READ_LOG,
    "add_source_pos": ADD_SOURCE_POS,
    "duplicate_delivery_report": DUPLICATE_DELIVERY_REPORT,
    "partition_backlog": PARTITION_BACKLOG,
    "create_tables": CREATE_TABLES,
}
