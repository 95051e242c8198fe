"""DuckDB SQL equivalents of some `queries`, run against views named after the tables. Matching uses no hashing."""

from string import ascii_lowercase, ascii_uppercase

_SPACED_WORD = r"[^\x20\x09-\x0D]+"
_PLAIN_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _lower_sql(text: str) -> str:
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def _words_sql(text: str, pattern: str) -> str:
    return f"regexp_extract_all(coalesce({text}, ''), '{pattern}')"


def _ngrams_sql(table: str, key: str, size: str) -> str:
    """Build SQL that explodes ``words`` into n-grams of ``size``, each a ``phrase`` with a 1-based ``start``."""
    starts = f"range(1, len(words) - {size} + 2)"
    return f"""
    SELECT {key}, {size} AS size, unnest({starts}) AS start,
           unnest([array_to_string(words[i:i + {size} - 1], ' ') FOR i IN {starts}]) AS phrase
    FROM {table} WHERE len(words) > 0"""


BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_words_sql(_lower_sql("text"), _PLAIN_WORD)} AS words FROM documents),
items AS (SELECT item_id, {_words_sql(_lower_sql("text"), _PLAIN_WORD)} AS words FROM benchmark),
wanted AS ({_ngrams_sql("items", "item_id", "least(10, len(words))")}),
sized AS (SELECT *, unnest((SELECT list(DISTINCT size) FROM wanted)) AS width FROM docs),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(d.start, d.start + d.size)) AS place
    FROM ({_ngrams_sql("sized", "doc_id", "width")}) d JOIN wanted USING (phrase))
SELECT doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY 1, 2"""

LINE_QUALITY = f"""
WITH docs AS (
    SELECT doc_id, source, coalesce(text, '') AS body, {_words_sql("text", _SPACED_WORD)} AS words FROM documents),
lines AS (
    SELECT *, {_words_sql(f"regexp_replace({_lower_sql('line')}, '[0-9]', '0', 'g')", _SPACED_WORD)} AS normal
    FROM (SELECT doc_id, source, md5(body) AS version, unnest(string_split(body, chr(10))) AS line FROM docs)
    WHERE len(normal) > 0),
by_line AS (
    SELECT doc_id, count(line) - count(DISTINCT line) AS n_dup_lines, count(line) FILTER (goes) AS n_removed_lines,
           coalesce(sum(len(normal)) FILTER (goes), 0)::BIGINT AS n_removed_words
    FROM (SELECT *, count(DISTINCT version) OVER (PARTITION BY source, normal) > 5 AS goes
          FROM (SELECT doc_id FROM docs) LEFT JOIN lines USING (doc_id))
    GROUP BY 1),
recurring AS (FROM ({_ngrams_sql("docs", "doc_id", "5")}) QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
repeats AS (
    SELECT doc_id, count(DISTINCT place) AS repeated
    FROM (SELECT doc_id, unnest(range(start, start + 5)) AS place FROM recurring) GROUP BY 1)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT base_failed AND n_words - n_removed_words >= 10 AND 100 * n_removed_words <= 70 * n_words AS kept,
       n_removed_lines, n_removed_words
FROM docs JOIN by_line USING (doc_id) LEFT JOIN repeats USING (doc_id)"""

URL_VERDICTS = f"""
SELECT page_id, {_lower_sql("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
       regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
       CASE WHEN '.' || host LIKE '%.example.org' AND path LIKE '/en/1%' THEN 'example.org/en/1'
            WHEN '.' || host LIKE '%.example.org' AND path LIKE '/es/%' THEN 'example.org/es/'
            WHEN '.' || host LIKE '%.com' AND path[:4] IN ('/fr/', '/de/') THEN 'com' || path[:4]
            WHEN '.' || host LIKE '%.org' AND path LIKE '/%' THEN 'org/' END AS rule,
       if(host = '' OR rule NOT IN ('org/', 'com/fr/'), 'block', 'allow') AS verdict
FROM pages"""
