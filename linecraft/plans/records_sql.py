"""DuckDB SQL stating what the records queries return (see ``records``)."""

from linecraft.plans.line_reading_sql import RECORD_LINES_SQL as _W
from linecraft.plans.line_reading_sql import version_lines_sql

# CTEs ending in ``parsed``, over ``lines``. Valid record lines: trimmed of
# spaces and tabs, Y-M-D (4, 1-2, 1-2 ASCII digits, a real date), spaces or
# tabs, and a code of ASCII letters.
PARSED_CTES = r""", trimmed AS (SELECT path, line_no, line, trim(line, ' ' || chr(9)) AS t FROM lines)
, matched AS (SELECT path, line_no, line, t,
    regexp_extract(t, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ \t]+([A-Za-z]+)$',
                   ['y', 'm', 'd', 'code']) AS f
    FROM trimmed)
, parsed AS (SELECT path, line_no, line, t,
    CASE WHEN f.y <> '' AND f.y <> '0000'
         THEN try_strptime(f.y || '-' || lpad(f.m, 2, '0') || '-' || lpad(f.d, 2, '0'),
                           '%Y-%m-%d')::DATE END AS day,
    f.code AS code FROM matched)
"""

PARSE_RECORDS_SQL = _W + PARSED_CTES + (
    "SELECT path, line_no, day, code FROM parsed WHERE day IS NOT NULL")
RECORD_REJECTS_SQL = _W + PARSED_CTES + (
    "SELECT path, line_no, line FROM parsed WHERE day IS NULL AND t <> ''")
RECORD_DAY_COUNTS_SQL = _W + PARSED_CTES + (
    "SELECT day, count(*) AS n FROM parsed WHERE day IS NOT NULL GROUP BY day")
COUNT_BY_CODE_SQL = _W + PARSED_CTES + (
    "SELECT code, count(*) AS n FROM parsed WHERE day IS NOT NULL GROUP BY code")
DISTINCT_DAY_CODES_SQL = _W + PARSED_CTES + (
    "SELECT DISTINCT day, code FROM parsed WHERE day IS NOT NULL")
DEDUP_LINES_SQL = _W + "SELECT DISTINCT line FROM lines"
DEDUP_LINES_NUMBERED_SQL = _W + (
    "SELECT line, row_number() OVER (ORDER BY line) AS pos FROM (SELECT DISTINCT line FROM lines)")
DEDUP_LINES_WITH_SOURCES_SQL = _W + (
    "SELECT line, list(DISTINCT path ORDER BY path) AS paths, count(DISTINCT path) AS n_files, "
    "count(*) AS n FROM lines GROUP BY line")
LINE_OCCURRENCES_SQL = _W + "SELECT line, count(*) AS n FROM lines GROUP BY line HAVING count(*) >= 2"

# Valid records of every version of a file, and of the feed.
_RECORD = r"'^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[ \t]+([A-Za-z]+)$', ['y', 'm', 'd', 'code']"
_DAY = ("CASE WHEN f.y <> '' AND f.y <> '0000' THEN try_strptime(f.y || '-' || lpad(f.m, 2, '0') "
        "|| '-' || lpad(f.d, 2, '0'), '%Y-%m-%d')::DATE END AS day, f.code AS code")
RECONCILE_FEED_SQL = "WITH " + version_lines_sql("record_lines", "records") + f""",
held AS (SELECT DISTINCT file_id, day, code FROM (SELECT file_id, {_DAY} FROM (
  SELECT file_id, regexp_extract(trim(line, ' ' || chr(9)), {_RECORD}) AS f FROM lines))
  WHERE day IS NOT NULL),
feed AS (SELECT row_key, delivered_on, day, code FROM (SELECT row_key, delivered_on, {_DAY} FROM (
  SELECT row_key, delivered_on, regexp_extract(trim(line, ' ' || chr(9)), {_RECORD}) AS f
  FROM record_feed WHERE line IS NOT NULL)) WHERE day IS NOT NULL),
newest AS (
  SELECT delivered_on, file_id, arrived_at FROM (
    SELECT d.delivered_on, t.*, row_number() OVER (
      PARTITION BY d.delivered_on, path ORDER BY arrived_at DESC, file_id DESC) AS place
    FROM (SELECT DISTINCT delivered_on FROM feed) d JOIN text_files t
      ON t.arrived_at < d.delivered_on AND t.input_set = 'records')
  WHERE place = 1 AND NOT deleted AND NOT (starts_with(file_name, '_') OR starts_with(file_name, '.')))
SELECT row_key, f.day, f.code, count(n.file_id) AS n_files,
       (max(struct_pack(a := n.arrived_at, i := n.file_id)) FILTER (n.file_id IS NOT NULL)).i AS file_id
FROM feed f LEFT JOIN (held h JOIN newest n USING (file_id))
  ON f.day = h.day AND f.code = h.code AND f.delivered_on = n.delivered_on
GROUP BY row_key, f.day, f.code
"""
