WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), words AS MATERIALIZED (
    SELECT doc, lang, source,
        unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs
), kept AS (
    SELECT lang, term, count(*) OVER (PARTITION BY lang) AS terms
    FROM words GROUP BY lang, term HAVING count(DISTINCT doc) >= 30
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), cells AS (
    SELECT lang, source, term, terms, coalesce(n, 0)::HUGEINT AS uses
    FROM sources JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM words GROUP BY ALL)
        USING (lang, source, term)
), shares AS MATERIALIZED (
    SELECT lang, source, term, uses,
        1 + 1000000000 * (uses + 5) // (sum(uses) OVER (PARTITION BY lang, source) + 5 * terms) AS p,
        1 + 1000000000 * (sum(uses) OVER (PARTITION BY lang, term) + 5)
            // (sum(uses) OVER (PARTITION BY lang) + 5 * terms) AS q
    FROM cells
), distances AS (
    SELECT lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS distance
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL
), pairs AS (
    SELECT lang, a.source, b.source AS item
    FROM sources a JOIN sources b USING (lang) WHERE a.source != b.source
), items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(distance, 0)::BIGINT AS value
    FROM pairs LEFT JOIN distances USING (lang, source, item)
    UNION ALL
    SELECT lang, source, 'term', term, (p - q)::BIGINT FROM shares WHERE uses > 0 AND p > q
)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 50
