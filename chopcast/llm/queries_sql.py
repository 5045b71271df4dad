"""DuckDB reference queries for the corpus query results that can be expressed in SQL."""

# Every five hexadecimal digits of the digest encode to four base32 characters.
ARCHIVE_RECORDS = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS hexadecimal FROM pages
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    array_to_string(list_transform(range(32), lambda n: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
        1 + (('0x' || substr(hexadecimal, 1 + n // 4 * 5, 5))::BIGINT >> (15 - n % 4 * 5) & 31)
    ]), '') AS payload_digest,
    if(page_id > min(page_id) OVER copies, 'revisit', 'response') AS record_type,
    nullif(min(page_id) OVER copies, page_id) AS refers_to,
    NULL::VARCHAR AS error
FROM payloads
WINDOW copies AS (PARTITION BY payload)
"""

BASE_REPETITION_MEASURES = r"""
WITH texts AS (
    SELECT
        doc_id,
        coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(split(body, chr(10)), lambda line: line ~ '(?s).*[^\x20\x09-\x0D].*') AS lines
    FROM documents
),
starts AS (SELECT doc_id, words, unnest(range(1, len(words) - 3)) AS start FROM texts),
repeated AS (
    SELECT doc_id, start FROM starts
    QUALIFY count(*) OVER (PARTITION BY doc_id, array_to_string(words[start:start + 4], ' ')) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n_covered
    FROM (SELECT doc_id, unnest(range(start, start + 5)) AS place FROM repeated)
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n_covered, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""
