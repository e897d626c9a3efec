"""DuckDB SQL stating what the streaming jobs hold once the stream is read.

A stream counts every visible version of a file, superseded ones included,
so these statements read all versions instead of the live ones only.
"""

from __future__ import annotations

from linecraft.plans.line_reading_sql import version_lines_sql
from linecraft.plans.records_sql import PARSED_CTES

_CORPUS_VERSIONS = "WITH " + version_lines_sql("text_lines", "corpus")
_RECORD_VERSIONS = "WITH " + version_lines_sql("record_lines", "records")

STREAMING_WORD_COUNT_SQL = _CORPUS_VERSIONS + "SELECT word, count(*) AS n FROM toks GROUP BY word"
STREAMING_DEDUP_LINES_SQL = _RECORD_VERSIONS + "SELECT DISTINCT line FROM lines"
STREAMING_RECORD_DAY_COUNTS_SQL = _RECORD_VERSIONS + PARSED_CTES + (
    "SELECT day, count(*) AS n FROM parsed WHERE day IS NOT NULL GROUP BY day")
