"""DuckDB SQL stating what the documents-table queries return."""

from linecraft.plans.line_reading_sql import WORD_PATTERN_SQL

_DOC_LINES = (
    "WITH parts AS (SELECT doc_id, lang, regexp_split_to_array(text, '\\r\\n|\\r|\\n') AS a "
    "FROM documents WHERE text IS NOT NULL), "
    "lines AS (SELECT doc_id, lang, generate_subscripts(a, 1) AS line_no, unnest(a) AS line "
    "FROM parts), "
    "toks AS (SELECT doc_id AS doc, line_no, unnest(regexp_extract_all(line, "
    + WORD_PATTERN_SQL + ")) AS word FROM lines) ")

SPLIT_LINES_SQL = _DOC_LINES + "SELECT doc_id, line_no, line FROM lines"
WORD_COUNT_DOCUMENTS_SQL = _DOC_LINES + "SELECT word, count(*) AS n FROM toks GROUP BY word"
INVERTED_INDEX_DOCUMENTS_SQL = _DOC_LINES + (
    ", line_tf AS (SELECT word, doc, line_no, count(*) AS c FROM toks GROUP BY ALL)"
    ", run AS (SELECT word, doc, CAST(sum(c) OVER (PARTITION BY word, doc ORDER BY line_no) "
    "AS BIGINT) AS n FROM line_tf) "
    "SELECT word, list({'doc': doc, 'n': n} ORDER BY n DESC, doc) AS postings FROM run "
    "WHERE n >= 2 GROUP BY word")
INVERTED_INDEX_TOTALS_DOCUMENTS_SQL = _DOC_LINES + (
    ", tf AS (SELECT word, doc, count(*) AS n FROM toks GROUP BY ALL) "
    "SELECT word, list({'doc': doc, 'n': n} ORDER BY n DESC, doc) AS postings FROM tf "
    "GROUP BY word")
DEDUP_DOCUMENT_LINES_SQL = _DOC_LINES + (
    "SELECT line FROM lines WHERE lang = 'en' UNION SELECT line FROM lines WHERE doc_id % 2 = 0")
