"""DuckDB SQL equivalents of the exact (non-approximate) article queries."""

_TOKEN = r"'[\p{L}\p{N}_]{2,}'"

_EXPANDED = r"""
    replacements AS (SELECT kind, word, min(replacement) AS replacement FROM word_lists GROUP BY ALL),
    pieces AS (
        SELECT doc_id, unnest(parts) AS word, generate_subscripts(parts, 1) AS place FROM (
            SELECT doc_id, regexp_extract_all(lower(text), '[\p{L}\p{N}_''’]+|[^\p{L}\p{N}_''’]+') AS parts
            FROM articles)
    ),
    expansions AS (
        SELECT doc_id, coalesce(string_agg(coalesce(replacement, word), '' ORDER BY place), '') AS expanded,
               count(replacement) AS replaced_count
        FROM articles LEFT JOIN pieces USING (doc_id)
        LEFT JOIN (SELECT * FROM replacements WHERE kind = 'contraction') USING (word) GROUP BY doc_id
    )"""

_ARTICLE_TERMS = f"""{_EXPANDED},
    tokens AS (
        SELECT doc_id, unnest(parts) AS word, generate_subscripts(parts, 1) AS place
        FROM (SELECT doc_id, regexp_extract_all(expanded, {_TOKEN}) AS parts FROM expansions)
    ),
    occurrences AS (
        SELECT doc_id, place, coalesce(replacement, word) AS term
        FROM tokens LEFT JOIN (SELECT * FROM replacements WHERE kind = 'lemma') USING (word)
        WHERE term NOT IN (SELECT word FROM word_lists WHERE kind IN ('stop', 'signature'))
    )"""

_DOCUMENT_TERMS = f"""
    occurrences AS (SELECT doc_id, unnest(regexp_extract_all(lower(text), {_TOKEN})) AS term FROM documents)"""


def _tfidf_sql(corpus_table: str) -> str:
    return f"""
    counts AS (SELECT doc_id, term, count(*) AS term_count FROM occurrences GROUP BY ALL),
    vocabulary AS (
        SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index, count(*) AS doc_count,
               1 + ln((1 + n) / (1 + count(*))) AS idf
        FROM counts, (SELECT count(*) AS n FROM {corpus_table})
        GROUP BY term, n HAVING 100 * count(*) BETWEEN 3 * n AND 70 * n
    ),
    weighted AS (
        SELECT doc_id, term, term_count * idf / sqrt(sum((term_count * idf) ** 2) OVER (PARTITION BY doc_id)) AS weight
        FROM counts JOIN vocabulary USING (term)
    )"""


_ARTICLES = f"{_ARTICLE_TERMS}, {_tfidf_sql('articles')}"
_DOCUMENTS = f"{_DOCUMENT_TERMS}, {_tfidf_sql('documents')}"

_PROFILES = r"""
    symbols AS (
        SELECT doc_id, unnest(regexp_extract_all(' ' || word || ' ', '(?s).')) AS symbol FROM (
            SELECT doc_id, unnest(regexp_extract_all(lower(text), '[^\t-\r\x{85}\p{Z}]+')) AS word FROM articles)
    ),
    profiles AS (
        SELECT doc_id, symbol, count(*) AS symbol_count FROM symbols GROUP BY doc_id, symbol
        QUALIFY 10 * count(*) OVER (PARTITION BY symbol) <= 4 * (SELECT count(*) FROM articles)
    )"""

ARTICLE_CONTRACTIONS_EXPANDED = f"WITH {_EXPANDED} SELECT * FROM expansions"

ARTICLE_TERMS = f"""
WITH {_ARTICLE_TERMS}
SELECT doc_id, coalesce(list(term ORDER BY place) FILTER (term IS NOT NULL), []) AS terms
FROM articles LEFT JOIN occurrences USING (doc_id) GROUP BY doc_id"""

ARTICLE_TERM_FREQUENCIES = f"""
WITH {_ARTICLES}
SELECT term, count(*) AS doc_count, sum(term_count)::BIGINT AS term_count,
       term IN (SELECT term FROM vocabulary) AS in_vocabulary
FROM counts GROUP BY term"""

ARTICLE_VOCABULARY = f"WITH {_ARTICLES} SELECT * FROM vocabulary"

ARTICLE_BOW_COUNTS = (
    f"WITH {_ARTICLES} SELECT * FROM counts SEMI JOIN vocabulary USING (term)"
)

ARTICLE_BOW_BINARY = f"""
WITH {_ARTICLES}
SELECT doc_id, (SELECT count(*)::INT FROM vocabulary) AS vocabulary_size,
       coalesce(list(term_index ORDER BY term_index) FILTER (term_index IS NOT NULL), []) AS term_indexes
FROM articles LEFT JOIN (SELECT * FROM counts JOIN vocabulary USING (term)) USING (doc_id) GROUP BY doc_id"""

ARTICLE_TFIDF = f"WITH {_ARTICLES} SELECT * FROM weighted"

DOCUMENT_TFIDF = f"WITH {_DOCUMENTS} SELECT * FROM weighted"

CLUSTER_FOLDERS_EXPORT = f"""
WITH {_DOCUMENTS},
    members AS (SELECT doc_id, lang, count(*) OVER (PARTITION BY lang) AS cluster_size FROM documents WHERE lang <> '')
SELECT lang AS cluster, term, cluster_size, sum(weight) AS weight_sum,
       row_number() OVER (PARTITION BY lang ORDER BY round(sum(weight), 6) DESC, term)::INT AS term_rank
FROM weighted JOIN members USING (doc_id) GROUP BY lang, term, cluster_size"""

ARTICLE_CHAR_PROFILE = f"WITH {_PROFILES} SELECT * FROM profiles"

ARTICLE_FEATURES_RESUME = f"""
WITH {_ARTICLES}, {_PROFILES},
    cells AS (
        SELECT 'terms' AS feature_set, doc_id, weight FROM articles LEFT JOIN weighted USING (doc_id)
        UNION ALL SELECT 'characters', doc_id, symbol_count FROM articles LEFT JOIN profiles USING (doc_id)
    )
SELECT feature_set, doc_id, count(weight) AS feature_count, coalesce(sum(weight), 0) AS value_sum,
       coalesce(max(weight), 0) AS value_max
FROM cells GROUP BY ALL"""

CONTAMINATION_FLAGS = f"""
WITH {_PROFILES},
    scores AS (SELECT doc_id, count(symbol) AS score FROM articles LEFT JOIN profiles USING (doc_id) GROUP BY ALL),
    marked AS (
        SELECT *, row_number() OVER (ORDER BY score DESC, doc_id) <= (count(*) OVER () * 50 + 1082) // 2164 AS flagged
        FROM scores
    )
SELECT *, if(flagged, row_number() OVER (PARTITION BY flagged ORDER BY doc_id), NULL) AS anomaly FROM marked"""
