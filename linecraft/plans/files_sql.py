"""DuckDB SQL stating what the catalog and cross-set queries return."""

from linecraft.plans.line_reading_sql import live_lines_sql, version_lines_sql

CURRENT_FILES_SQL = """
SELECT path, file_id, input_set, file_name, arrived_at, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY arrived_at DESC, file_id DESC) AS rn,
         count(*) OVER (PARTITION BY path) AS versions
  FROM text_files) WHERE rn = 1 AND NOT deleted
"""
LATE_FILES_SQL = """
SELECT file_id, path, input_set,
       (epoch_us(arrived_at) - epoch_us(modified_at)) / 3600000000.0 AS delay_hours
FROM text_files
WHERE NOT deleted AND modified_at IS NOT NULL
  AND epoch_us(arrived_at) - epoch_us(modified_at) > 86400000000
"""
REPEATED_DELIVERIES_SQL = """
SELECT source, file_id, byte_offset, count(*) AS copies FROM (
  SELECT 'text_lines' AS source, file_id, byte_offset FROM text_lines
  UNION ALL SELECT 'record_lines', file_id, byte_offset FROM record_lines
  UNION ALL SELECT 'number_lines', file_id, byte_offset FROM number_lines)
GROUP BY ALL HAVING count(*) > 1
"""
QUARANTINE_LINES_SQL = """
WITH rows AS (
  SELECT 'text_lines' AS source, file_id, byte_offset, line FROM text_lines
  UNION ALL SELECT 'record_lines', file_id, byte_offset, line FROM record_lines
  UNION ALL SELECT 'number_lines', file_id, byte_offset, line FROM number_lines),
keyed AS (SELECT source, file_id, byte_offset, bool_or(line IS NULL) AS has_null
          FROM rows GROUP BY ALL)
SELECT source, file_id, byte_offset,
       CASE WHEN file_id NOT IN (SELECT file_id FROM text_files) THEN 'unknown_file'
            ELSE 'null_line' END AS reason
FROM keyed WHERE file_id NOT IN (SELECT file_id FROM text_files) OR has_null
"""


def _per_set(table: str, input_set: str, select: str) -> str:
    return "(WITH " + live_lines_sql(table, input_set) + select + ")"


FILE_LINE_COUNTS_SQL = " UNION ALL ".join(
    _per_set(t, s, f"SELECT live.path, '{s}' AS input_set, coalesce(max(lines.line_no), 0) "
                   "AS lines FROM live LEFT JOIN lines USING (path) GROUP BY live.path")
    for t, s in (("text_lines", "corpus"), ("record_lines", "records"),
                 ("number_lines", "numbers")))
READ_LINES_SQL = " UNION ALL ".join(
    _per_set(t, s, "SELECT line FROM lines")
    for t, s in (("text_lines", "corpus"), ("record_lines", "records"),
                 ("number_lines", "numbers")))
UNION_ALL_SQL = " UNION ALL ".join(
    _per_set(t, s, f"SELECT '{s}' AS input_set, line FROM lines")
    for t, s in (("record_lines", "records"), ("number_lines", "numbers")))

# The bag of lines of every version against that of the version before it.
_CHANGES_TEMPLATE = """, history AS (
  SELECT file_id, path, lag(file_id) OVER (PARTITION BY path ORDER BY arrived_at, file_id) AS old_id
  FROM text_files
  WHERE input_set = '{input_set}'
    AND NOT (starts_with(file_name, '_') OR starts_with(file_name, '.'))),
sides AS (
  SELECT h.file_id, h.path, l.line, 1 AS old, 0 AS new FROM history h JOIN lines l ON l.file_id = old_id
  UNION ALL
  SELECT h.file_id, h.path, l.line, 0, 1 FROM history h JOIN lines l ON l.file_id = h.file_id
  WHERE old_id IS NOT NULL)
SELECT file_id, path, line, sum(old) AS n_before, sum(new) AS n_after
FROM sides GROUP BY ALL HAVING sum(old) <> sum(new)"""
LINE_CHANGES_SQL = " UNION ALL ".join(
    "(WITH " + version_lines_sql(t, s) + _CHANGES_TEMPLATE.format(input_set=s) + ")"
    for t, s in (("text_lines", "corpus"), ("record_lines", "records"),
                 ("number_lines", "numbers")))
