"""DuckDB SQL stating what the searches return (see ``search``)."""

from linecraft.plans.line_reading_sql import WORD_PATTERN_SQL

RANKED_SEARCH_SQL = f"""
WITH texts AS (SELECT doc_id, regexp_extract_all(text, {WORD_PATTERN_SQL}) AS w FROM documents),
size AS (SELECT count(*) AS docs, avg(len(w)) AS average FROM texts WHERE len(w) > 0),
tf AS (SELECT doc_id, size, word, count(*) AS n FROM
       (SELECT doc_id, len(w) AS size, unnest(w) AS word FROM texts) GROUP BY ALL),
df AS (SELECT word, count(*) AS df FROM tf GROUP BY word),
asked AS (SELECT DISTINCT item_id, word FROM
          (SELECT item_id, unnest(regexp_extract_all(text, {WORD_PATTERN_SQL})) AS word FROM benchmark)),
scores AS (
  SELECT item_id, doc_id, round(sum(ln(1 + (docs - df + 0.5) / (df + 0.5))
         * 2.2 * n / (n + 1.2 * (0.25 + 0.75 * size / average))), 6) AS score
  FROM asked JOIN tf USING (word) JOIN df USING (word) CROSS JOIN size GROUP BY item_id, doc_id)
SELECT item_id, pos, doc_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS pos FROM scores)
WHERE pos <= 10
"""
