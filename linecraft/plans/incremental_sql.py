"""DuckDB SQL stating what the incremental jobs hold after their last batch.

The word count and the totals index must equal their one-shot versions
(``corpus_sql``); the append-only store is stated here.
"""

from __future__ import annotations

from linecraft.plans.line_reading_sql import version_lines_sql

# Every distinct line of every visible records version, with the earliest
# arrival of a version that holds it.
DEDUP_APPEND_SQL = "WITH " + version_lines_sql("record_lines", "records") + """
SELECT l.line, min(f.arrived_at) AS first_seen_at
FROM lines l JOIN text_files f USING (file_id)
GROUP BY l.line
"""
