"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

from desklens.llm.quality import RULE_BITS, RULES, STANDARD_POLICY

WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), referred AS (
    SELECT *, CASE WHEN payload_bytes >= 100
        THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM referred
"""

_FAILURE_BITS = " + ".join(
    f"({sql})::BIGINT * {RULE_BITS[name]}" for name, sql in RULES.items()
)

QUALITY_VERDICTS = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), words AS (
    SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), triples AS (
    SELECT row_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS triple
    FROM words WINDOW w AS (PARTITION BY row_id ORDER BY place)
), repeated AS (
    SELECT row_id, place FROM triples WHERE triple IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY row_id, triple) > 1
), covered AS (
    SELECT row_id, count(DISTINCT place + step) AS places FROM repeated, range(3) steps(step)
    GROUP BY row_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(places, 0) AS n_repeat_words,
           length(regexp_replace(body, '[^\pL\pM]', '', 'g')) AS n_letters,
           len(regexp_extract_all(body, '\p{{Lu}}')) AS n_capitals,
           len(lines) AS n_lines,
           len([1 FOR l IN lines IF regexp_matches(l, '^[\s\v]*[-*•‣◦][\s\v]')]) AS n_bullet_lines,
           len([1 FOR l IN lines IF regexp_matches(l, '(\.\.\.|…)[\s\v]*$')]) AS n_ellipsis_lines,
           len([1 FOR l IN lines IF regexp_matches(l, '[.!?"''”»。！？][\s\v]*$')])
               AS n_finished_lines
    FROM texts LEFT JOIN covered USING (row_id)
), ledger AS (
    SELECT *, {_FAILURE_BITS} AS failure_bits FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       failure_bits & {STANDARD_POLICY.mask} = 0 AS kept,
       failure_bits, {STANDARD_POLICY.version} AS policy_version
FROM ledger
"""

_LOWER_CASED = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

SOURCE_DIVERGENCE = rf"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, coalesce(lang, '') AS lang,
           coalesce(source, '') AS source,
           regexp_extract_all({_LOWER_CASED}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents
), occurrences AS (
    SELECT row_id, lang, source, unnest(terms) AS term FROM docs
), kept AS (
    SELECT lang, term FROM occurrences GROUP BY ALL HAVING count(DISTINCT row_id) >= 3
), counts AS (
    SELECT lang, source, term, count(row_id)::HUGEINT AS n
    FROM (SELECT DISTINCT lang, source FROM docs) JOIN kept USING (lang)
    LEFT JOIN occurrences USING (lang, source, term) GROUP BY ALL
), groups AS (
    SELECT *, 1 + 1000000000 * (n + 1) // sum(n + 1) OVER (PARTITION BY lang, source) AS p
    FROM counts
), langs AS (
    SELECT lang, term,
           1 + 1000000000 * (sum(n) + 1) // sum(sum(n) + 1) OVER (PARTITION BY lang) AS q
    FROM counts GROUP BY lang, term
), pairs AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM groups a JOIN groups b USING (lang, term) GROUP BY ALL
), items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM (SELECT DISTINCT lang, source FROM docs)
    JOIN (SELECT DISTINCT lang, source AS item FROM docs) USING (lang)
    LEFT JOIN pairs USING (lang, source, item) WHERE item <> source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q
    FROM groups JOIN langs USING (lang, term) WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 200
"""
