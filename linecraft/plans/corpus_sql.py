"""DuckDB SQL stating what the corpus queries return (see ``corpus``)."""

from linecraft.plans.line_reading_sql import CORPUS_LINES_SQL as _W
from linecraft.plans.line_reading_sql import WORD_PATTERN_SQL

_TF = ", tf AS (SELECT word, path AS doc, count(*) AS n FROM toks GROUP BY word, path)\n"
_RUN = (", line_tf AS (SELECT word, path AS doc, line_no, count(*) AS c FROM toks "
        "GROUP BY word, path, line_no)\n"
        ", run AS (SELECT word, doc, line_no, CAST(sum(c) OVER (PARTITION BY word, doc "
        "ORDER BY line_no) AS BIGINT) AS n FROM line_tf)\n")

READ_DOCUMENTS_SQL = _W + "SELECT path, doc, line_no, line FROM lines"
TOKENIZE_SQL = _W + "SELECT path, line_no, word FROM toks"
WORD_COUNT_SQL = _W + "SELECT word, count(*) AS n FROM toks GROUP BY word"
TERM_FREQUENCY_SQL = _W + _TF + "SELECT word, doc, n FROM tf"
TERM_FREQUENCY_BY_LINE_SQL = _W + _RUN + "SELECT word, doc, line_no, c AS n FROM line_tf"
RUNNING_COUNT_SQL = _W + _RUN + "SELECT word, doc, line_no, n FROM run"
FILTER_MIN_COUNT_SQL = _W + _TF + "SELECT word, doc, n FROM tf WHERE n >= 2"
COLLECT_POSTINGS_SQL = _W + _TF + (
    "SELECT word, list({'doc': doc, 'n': n} ORDER BY doc) AS postings, "
    "count(*) AS n_docs FROM tf GROUP BY word")
SORT_POSTINGS_SQL = _W + _TF + (
    "SELECT word, row_number() OVER (PARTITION BY word ORDER BY n DESC, doc) AS pos, doc, n "
    "FROM tf")
FORMAT_POSTINGS_SQL = _W + _TF + (
    "SELECT word, string_agg(doc || ':' || n || ';', '' ORDER BY n DESC, doc) AS postings "
    "FROM tf GROUP BY word")
INVERTED_INDEX_SQL = _W + _RUN + (
    "SELECT word, list({'doc': doc, 'n': n} ORDER BY n DESC, doc) AS postings "
    "FROM run WHERE n >= 2 GROUP BY word")
INVERTED_INDEX_TOTALS_SQL = _W + _TF + (
    "SELECT word, list({'doc': doc, 'n': n} ORDER BY n DESC, doc) AS postings "
    "FROM tf GROUP BY word")
INVERTED_INDEX_TOTALS_BY_NAME_SQL = _W + (
    ", tfn AS (SELECT word, doc, count(*) AS n FROM toks GROUP BY word, doc) "
    "SELECT word, list({'doc': doc, 'n': n} ORDER BY n DESC, doc) AS postings "
    "FROM tfn GROUP BY word")
TOP_WORDS_PER_FILE_SQL = _W + _TF + (
    "SELECT doc, pos, word, n FROM (SELECT doc, word, n, row_number() OVER "
    "(PARTITION BY doc ORDER BY n DESC, word) AS pos FROM tf) WHERE pos <= 10")
TOP_WORDS_SQL = _W + (
    ", wc AS (SELECT word, count(*) AS n FROM toks GROUP BY word) "
    "SELECT row_number() OVER (ORDER BY n DESC, word) AS pos, word, n FROM wc "
    "ORDER BY n DESC, word LIMIT 100")
NUMBER_CORPUS_LINES_SQL = _W + (
    "SELECT row_number() OVER (ORDER BY path, line_no) AS pos, path, line_no FROM lines")
SORT_TEXT_SQL = _W + (
    "SELECT row_number() OVER (ORDER BY word) AS pos, word FROM "
    "(SELECT DISTINCT word FROM toks) ORDER BY word LIMIT 1000")
WORD_DICTIONARY_SQL = _W + (
    "SELECT word, row_number() OVER (ORDER BY word) AS id FROM (SELECT DISTINCT word FROM toks)")
DOCUMENT_FREQUENCY_SQL = _W + "SELECT word, count(DISTINCT path) AS n_docs FROM toks GROUP BY word"
FILE_TOKEN_STATS_SQL = _W + (
    ", fl AS (SELECT path, max(line_no) AS lines FROM lines GROUP BY path)"
    ", ft AS (SELECT path, count(*) AS tokens, count(DISTINCT word) AS dw FROM toks GROUP BY path) "
    "SELECT live.path AS doc, coalesce(fl.lines, 0) AS lines, coalesce(ft.tokens, 0) AS tokens, "
    "coalesce(ft.dw, 0) AS distinct_words FROM live LEFT JOIN fl USING (path) "
    "LEFT JOIN ft USING (path)")
CORPUS_STATS_SQL = _W + (
    "SELECT (SELECT count(*) FROM live) AS files, (SELECT count(*) FROM lines) AS lines, "
    "(SELECT count(*) FROM toks) AS tokens, (SELECT count(DISTINCT word) FROM toks) "
    "AS distinct_words")
WORD_LINE_INDEX_SQL = _W + (
    "SELECT word, path AS doc, list(DISTINCT line_no ORDER BY line_no) AS line_nos "
    "FROM toks GROUP BY word, path")
INDEX_LOOKUP_SQL = _W + _TF + (
    "SELECT word, list({'doc': doc, 'n': n} ORDER BY n DESC, doc) AS postings FROM tf "
    "WHERE word IN ('zygrilio', 'treskaiza', 'dychaisy', 'Zygrilio', '2012-1-15', "
    "'no-such-word') GROUP BY word")
WRITE_KV_SQL = _W + "SELECT word || chr(9) || count(*) AS line FROM toks GROUP BY word"
WORD_WEIGHTS_SQL = _W + _TF + (
    ", dfs AS (SELECT word, count(*) AS df FROM tf GROUP BY word) "
    "SELECT word, doc, n, df, n * ln((SELECT count(DISTINCT doc) FROM tf) / df) AS weight "
    "FROM tf JOIN dfs USING (word)")
NEXT_WORD_COUNTS_SQL = _W + (
    ", split AS (SELECT regexp_extract_all(line, " + WORD_PATTERN_SQL + ") AS w FROM lines)"
    ", pairs AS (SELECT unnest(w[:-2]) AS word, unnest(w[2:]) AS next_word FROM split "
    "WHERE len(w) > 1) "
    "SELECT word, next_word, count(*) AS n, "
    "count(*) / sum(count(*)) OVER (PARTITION BY word) AS share FROM pairs GROUP BY word, next_word")
