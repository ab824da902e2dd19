WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(lower(text), '[0-9a-z\x{80}-\x{10FFFF}]+')) AS word
    FROM documents
), postings AS (
    SELECT doc_id, word, count(*)::DOUBLE AS frequency,
        sum(count(*)) OVER (PARTITION BY doc_id) AS length,
        count(*) OVER (PARTITION BY word) AS holders,
        sum(count(*)) OVER () AS n_words,
        (SELECT count(*) FROM documents) AS n_docs
    FROM words
    GROUP BY doc_id, word
), scores AS (
    SELECT q.doc_id AS query_id, d.doc_id, sum((
        ln(1 + (d.n_docs - d.holders + 0.5) / (d.holders + 0.5)) * d.frequency * 2.2
        / (d.frequency + 1.2 * (0.25 + 0.75 * d.length / d.n_words * d.n_docs))
    )::DECIMAL(30, 14))::DOUBLE AS score
    FROM postings q JOIN postings d USING (word)
    WHERE q.doc_id % 100 = 0
    GROUP BY q.doc_id, d.doc_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id)::INT AS rank,
    doc_id, score
FROM scores
QUALIFY rank <= 10
