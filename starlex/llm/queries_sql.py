"""Brute-force DuckDB reference implementations of the queries in ``llm.queries`` that can be expressed in SQL."""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages),
referring AS (
    SELECT *, if(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id), NULL) AS first
    FROM payloads)
SELECT page_id, payload_bytes, payload_digest, if(first IS NULL, 'response', 'revisit') AS record_type,
    first AS refers_to
FROM referring"""

TRIGRAM_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', one, two, three) AS shingle
    FROM (
        SELECT doc_id, len(words) AS n_words, generate_subscripts(words, 1) AS place,
            unnest(words) AS one, unnest(words[2:]) AS two, unnest(words[3:]) AS three
        FROM worded)
    WHERE place <= greatest(n_words - 2, 1)),
sizes AS MATERIALIZED (SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles AS a JOIN shingles AS b USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes AS a ON a.doc_id = one JOIN sizes AS b ON b.doc_id = other
    WHERE 100 * common >= 90 * (a.n_shingles + b.n_shingles - common)),
reached AS (
    SELECT doc_id, doc_id AS relative FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON one = relative)
SELECT doc_id, coalesce(n_shingles, 0) AS n_shingles, min(relative) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY ALL"""
