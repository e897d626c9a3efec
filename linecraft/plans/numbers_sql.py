"""DuckDB SQL stating what the numbers queries return (see ``numbers``)."""

from linecraft.plans.line_reading_sql import NUMBER_LINES_SQL as _W

# Integer lines: trimmed of spaces and tabs, an optional sign and ASCII
# digits that fit a signed 64-bit integer.
_VALUES = r""", trimmed AS (SELECT path, line_no, line, trim(line, ' ' || chr(9)) AS t FROM lines)
, valued AS (SELECT path, line_no, line, t,
    CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS value
    FROM trimmed)
"""

PARSE_INTEGERS_DROP_SQL = _W + _VALUES + (
    "SELECT path, line_no, value FROM valued WHERE value IS NOT NULL")
NUMBER_REJECTS_SQL = _W + _VALUES + (
    "SELECT path, line_no, line FROM valued WHERE value IS NULL AND t <> ''")
SORT_RANK_SQL = _W + _VALUES + (
    "SELECT row_number() OVER (ORDER BY value) AS pos, value FROM valued WHERE value IS NOT NULL")
SORT_NUMERIC_SQL = _W + _VALUES + (
    "SELECT row_number() OVER (ORDER BY value) AS pos, value FROM valued "
    "WHERE value IS NOT NULL ORDER BY value LIMIT 1000")
NUMBER_VALUE_COUNTS_SQL = _W + _VALUES + (
    "SELECT value, count(*) AS n FROM valued WHERE value IS NOT NULL GROUP BY value")
NUMBER_STATS_SQL = _W + _VALUES + (
    "SELECT count(value) AS n, min(value) AS min_value, max(value) AS max_value, "
    "CAST(sum(CAST(value AS HUGEINT)) AS DECIMAL(38,0)) AS total FROM valued")
