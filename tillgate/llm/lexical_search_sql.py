"""DuckDB reference SQL for BM25 search, scoring all query-document pairs exhaustively."""

from string import ascii_lowercase, ascii_uppercase

_TERMS_SQL = rf"""unnest(regexp_extract_all(
    translate(text, '{ascii_uppercase}', '{ascii_lowercase}'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
))"""

TOP_DOCUMENTS_SQL = f"""
WITH postings AS (
    SELECT doc_id, term, count(*) AS tf
    FROM (SELECT doc_id, {_TERMS_SQL} AS term FROM documents)
    GROUP BY ALL
), lengths AS (
    SELECT doc_id, sum(tf)::BIGINT AS n FROM postings GROUP BY ALL
), corpus AS (
    SELECT count(*) AS documents, sum(n)::BIGINT AS occurrences FROM lengths
), weights AS (
    SELECT term, floor(1000 * ln((2 * documents + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings, corpus
    GROUP BY term, documents
), norms AS (
    SELECT doc_id, 25 + 75 * n * documents // occurrences AS m FROM lengths, corpus
), scores AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM (SELECT item_id, {_TERMS_SQL} AS term FROM (SELECT DISTINCT item_id, text FROM benchmark))
    JOIN weights USING (term) JOIN postings USING (term) JOIN norms USING (doc_id)
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
"""
