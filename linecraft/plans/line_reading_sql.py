"""DuckDB SQL that states the line-reading rules, for checking the readers.

``live_lines_sql(table, input_set)`` gives a WITH clause defining ``live``
(live, visible files of the set) and ``lines`` (file_id, path, doc, line_no,
line): the current version per path by latest ``arrived_at`` then larger
``file_id``; repeated (file_id, byte_offset) rows once; null lines empty;
a leading U+FEFF dropped from each file's first row; one trailing CR
dropped from every row; rows split at the remaining CRs and numbered per
file in byte_offset order.
"""

from __future__ import annotations

# Characters that separate words: space, tab, LF, CR, form feed (RE2 syntax).
WORD_PATTERN_SQL = r"'[^ \t\n\r\f]+'"

_LIVE_LINES_TEMPLATE = """
cur AS (
  SELECT file_id, path, file_name, deleted,
         row_number() OVER (PARTITION BY path ORDER BY arrived_at DESC, file_id DESC) AS rn
  FROM text_files WHERE input_set = '{input_set}'),
{live},
delivered AS (
  SELECT file_id, byte_offset, any_value(line) AS line FROM {table}
  WHERE file_id IN (SELECT file_id FROM live) GROUP BY file_id, byte_offset),
firsts AS (SELECT file_id, min(byte_offset) AS first_offset FROM delivered GROUP BY file_id),
cleaned AS (
  SELECT d.file_id, d.byte_offset,
         CASE WHEN d.byte_offset = f.first_offset AND starts_with(coalesce(d.line, ''), chr(65279))
              THEN substr(coalesce(d.line, ''), 2) ELSE coalesce(d.line, '') END AS t0
  FROM delivered d JOIN firsts f USING (file_id)),
pieces AS (
  SELECT file_id, byte_offset,
         string_split(CASE WHEN ends_with(t0, chr(13)) THEN substr(t0, 1, length(t0) - 1)
                           ELSE t0 END, chr(13)) AS parts
  FROM cleaned),
starts AS (
  SELECT file_id, byte_offset, parts,
         coalesce(sum(len(parts)) OVER (PARTITION BY file_id ORDER BY byte_offset
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start
  FROM pieces),
numbered AS (
  SELECT file_id, start, unnest(parts) AS line, generate_subscripts(parts, 1) AS i FROM starts),
lines AS (
  SELECT n.file_id, l.path, l.file_name AS doc, CAST(n.start + n.i AS BIGINT) AS line_no, n.line
  FROM numbered n JOIN live l USING (file_id)),
toks AS (
  SELECT path, doc, line_no, unnest(regexp_extract_all(line, {word_pattern})) AS word FROM lines)
"""


# The current, visible version of every path that is not removed.
_LIVE_CURRENT = """live AS (
  SELECT file_id, path, file_name FROM cur
  WHERE rn = 1 AND NOT deleted
    AND NOT (starts_with(file_name, '_') OR starts_with(file_name, '.')))"""

# Every visible version that is not a removal, superseded ones included.
_LIVE_ALL_VERSIONS = """live AS (
  SELECT file_id, path, file_name FROM text_files
  WHERE input_set = '{input_set}' AND NOT deleted
    AND NOT (starts_with(file_name, '_') OR starts_with(file_name, '.')))"""


def live_lines_sql(table: str, input_set: str) -> str:
    """WITH clause (without the WITH keyword) defining live, lines and toks."""
    return _LIVE_LINES_TEMPLATE.format(table=table, input_set=input_set, live=_LIVE_CURRENT,
                                       word_pattern=WORD_PATTERN_SQL)


def version_lines_sql(table: str, input_set: str) -> str:
    """Like ``live_lines_sql``, but over every visible version ever delivered."""
    return _LIVE_LINES_TEMPLATE.format(
        table=table, input_set=input_set, word_pattern=WORD_PATTERN_SQL,
        live=_LIVE_ALL_VERSIONS.format(input_set=input_set))


CORPUS_LINES_SQL = "WITH " + live_lines_sql("text_lines", "corpus")
RECORD_LINES_SQL = "WITH " + live_lines_sql("record_lines", "records")
NUMBER_LINES_SQL = "WITH " + live_lines_sql("number_lines", "numbers")
