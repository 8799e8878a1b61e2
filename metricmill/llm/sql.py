"""Brute-force DuckDB reference SQL for the corpus queries. Input tables must have unique ids."""

_SPACED_WORDS = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_PLAIN_WORDS = r"regexp_extract_all({}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_LETTER_WORDS = r"regexp_extract_all({}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')"
_TEXT = "coalesce(text, '')"
_LOWERED = (
    f"translate({_TEXT}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def _word_windows_sql(
    table: str, key: str, length: int, keep_short: bool = False
) -> str:
    """Build SQL for each n-gram of ``words``: its ``phrase``, 1-based ``start`` and ``size``."""
    count_expr = f"len(words) - {length - 1}"
    if keep_short:
        count_expr = f"greatest({count_expr}, least(len(words), 1))"
    return f"""
    SELECT {key}, w.start, w.size, w.phrase FROM (
        SELECT {key}, unnest([
            {{start: i, size: least({length}, len(words)),
              phrase: array_to_string(words[i:i + {length - 1}], ' ')}}
            FOR i IN generate_series(1, {count_expr})
        ]) AS w FROM {table}
    )"""


BASE_QUALITY_COUNTS = f"""
WITH texts AS (
    SELECT doc_id, {_TEXT} AS body, {_SPACED_WORDS.format(_TEXT)} AS words,
           [line FOR line IN string_split(body, chr(10))
            IF len({_SPACED_WORDS.format("line")}) > 0] AS lines
    FROM documents
), windows AS ({_word_windows_sql("texts", "doc_id", 8)}
), repeated AS (
    SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT word) AS n
    FROM (SELECT doc_id, unnest(range(start, start + 8)) AS word FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

BASE_LICENSE_PHRASES = f"""
WITH texts AS (SELECT doc_id, {_PLAIN_WORDS.format(_LOWERED)} AS words FROM documents),
phrases(phrase, label) AS (VALUES
    ('under the mit license', 'mit'), ('apache license version 2', 'apache-2'),
    ('cc by nc', 'cc-by-nc')
), windows AS ({_word_windows_sql("texts", "doc_id", 3)} UNION ALL {_word_windows_sql("texts", "doc_id", 4)}
), places AS (SELECT doc_id, start - 1 AS start, label FROM windows JOIN phrases USING (phrase))
SELECT doc_id, any_value(len(words)) AS n_words, count(start) AS n_base,
       min(start) AS first_word, max(start) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id) GROUP BY doc_id
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       if(payload_bytes >= 100 AND page_id > first_id, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', first_id, NULL) AS refers_to
FROM payloads
"""

REPEATED_PASSAGES = f"""
WITH texts AS (SELECT doc_id, {_SPACED_WORDS.format(_TEXT)} AS words FROM documents),
windows AS ({_word_windows_sql("texts", "doc_id", 20)}
), repeats AS (
    SELECT doc_id, start FROM windows
    QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY doc_id, start) > 1
), removed AS (SELECT DISTINCT doc_id, unnest(range(start, start + 20)) AS place FROM repeats),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS body
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
       sha256(coalesce(body, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

LINKED_DOCUMENTS = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_SPACED_WORDS.format(_LOWERED)} AS words FROM documents),
shingles AS (SELECT DISTINCT doc_id, phrase FROM ({_word_windows_sql("texts", "doc_id", 3, True)})),
sizes AS (
    SELECT doc_id, count(phrase) AS n FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), overlap AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
    FROM shingles x JOIN shingles y ON x.phrase = y.phrase AND x.doc_id <> y.doc_id GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b FROM overlap JOIN sizes x ON a = x.doc_id JOIN sizes y ON b = y.doc_id
    WHERE 100 * shared >= 90 * (x.n + y.n - shared)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, n AS n_shingles,
       (SELECT min(other) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM sizes
"""

SIMILAR_DOCUMENTS = f"""
SELECT doc_id, n_shingles, component_id, count(*) OVER (PARTITION BY component_id) AS group_size
FROM ({LINKED_DOCUMENTS})
"""

BENCHMARK_OVERLAP = f"""
WITH texts AS (SELECT doc_id, {_PLAIN_WORDS.format(_LOWERED)} AS words FROM documents),
items AS (SELECT item_id, {_PLAIN_WORDS.format(_LOWERED)} AS words FROM benchmark),
windows AS ({_word_windows_sql("items", "item_id", 13, True)}
), phrases AS (
    SELECT doc_id, size, unnest(generate_series(1, len(words) - size + 1)) AS start,
           unnest([array_to_string(words[i:i + size - 1], ' ')
                   FOR i IN generate_series(1, len(words) - size + 1)]) AS phrase
    FROM texts, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(p.start, p.start + p.size)) AS place
    FROM phrases p JOIN windows USING (phrase)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""

_VALID_EMBEDDINGS = """(
    SELECT * FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
)"""

EMBEDDING_DEVIATIONS = f"""
WITH entries AS (
    SELECT vec_id, floor(1024 * unnest(embedding)::DOUBLE)::BIGINT + 100000 AS x,
           generate_subscripts(embedding, 1) AS dimension
    FROM {_VALID_EMBEDDINGS}
), gaps AS (
    SELECT vec_id, count(*) OVER same AS n, n * x - sum(x) OVER same AS gap
    FROM entries WINDOW same AS (PARTITION BY dimension)
)
SELECT vec_id, n, sum(gap * gap)::BIGINT AS deviation FROM gaps GROUP BY ALL
"""

BEST_MATCHES = f"""
WITH points AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS point FROM {_VALID_EMBEDDINGS}
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.point, c.point)::BIGINT AS score
    FROM points q JOIN points c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 5
"""

SOURCE_DIVERGENCE = f"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           {_LETTER_WORDS.format(_LOWERED)} AS words
    FROM documents
), uses AS (SELECT doc_id, lang, source, unnest(words) AS term FROM texts),
sources AS (SELECT DISTINCT lang, source FROM texts),
kept AS (
    SELECT lang, term,
           1 + 1000000000 * (count(*) + 1) // sum(count(*) + 1) OVER (PARTITION BY lang) AS q
    FROM uses GROUP BY lang, term HAVING count(DISTINCT doc_id) >= 3
), shares AS (
    SELECT lang, source, term, q, count(doc_id) AS n,
           1 + 1000000000 * (n + 1) // sum(n + 1) OVER (PARTITION BY lang, source) AS p
    FROM sources JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term)
    GROUP BY lang, source, term, q
), priced AS (
    SELECT s.lang, s.source, 'pair' AS part, o.source AS item,
           coalesce(sum((a.p - b.p) * (a.p - b.p) // b.p), 0) AS value
    FROM sources s JOIN sources o ON s.lang = o.lang AND s.source <> o.source
    LEFT JOIN (shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term)
      ON a.lang = s.lang AND a.source = s.source AND b.source = o.source
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM priced QUALIFY part = 'pair' OR rank <= 200
"""
