"""What some of the corpus queries return, stated a second time in plain DuckDB SQL.

The statements are written for clarity, not for scale. The tests compare the queries with them.
"""

_LOWERCASE_TRANSLATE_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

WARC_ROUND_TRIP = """
WITH payloads AS (
  SELECT page_id, coalesce(html, '') AS payload FROM pages
), referred AS (
  SELECT *, CASE WHEN strlen(payload) >= 1000
    THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
  FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
  if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM referred
"""

NEAR_DUPLICATES = rf"""
WITH RECURSIVE texts AS (
  SELECT doc_id, regexp_extract_all(translate(text, {_LOWERCASE_TRANSLATE_ARGS}), '[^\x20\x09-\x0D]+') AS words
  FROM documents
), shingles AS (
  SELECT DISTINCT doc_id,
    unnest([array_to_string(words[i:i + 1], ' ') FOR i IN range(1, greatest(len(words), 2))])
      AS shingle
  FROM texts WHERE len(words) > 0
), sizes AS (
  SELECT doc_id, count(shingle) AS n_shingles
  FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), overlap AS (
  SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
  FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
  SELECT one, other
  FROM overlap JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
  WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
), reach AS (
  SELECT doc_id, doc_id AS reached FROM documents
  UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""

REPEATED_PASSAGES = r"""
WITH texts AS (
  SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
), places AS (
  SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
    unnest([array_to_string(words[i:i + 12], ' ') FOR i IN range(1, len(words) - 11)]) AS phrase
  FROM texts
), starts AS (
  SELECT *, phrase IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY phrase) AS repeats
  FROM places
), judged AS (
  SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed
  FROM starts
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
  sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

BENCHMARK_CONTAMINATION = rf"""
WITH texts AS (
  SELECT doc_id, item_id, regexp_extract_all(
    translate(coalesce(text, ''), {_LOWERCASE_TRANSLATE_ARGS}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), windows AS (
  SELECT item_id::VARCHAR AS item_id, least(len(words), 13) AS size, unnest(
    [array_to_string(words[i:i + 12], ' ') FOR i IN range(1, greatest(len(words) - 11, 2))]
  ) AS phrase
  FROM texts WHERE doc_id IS NULL AND len(words) > 0
), phrases AS (
  SELECT doc_id, size, generate_subscripts(words, 1) AS start,
    unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) + 1)])
      AS phrase
  FROM texts, (SELECT DISTINCT size FROM windows) WHERE doc_id IS NOT NULL
), hits AS (
  SELECT doc_id, item_id, unnest(range(start, start + size)) AS place
  FROM phrases JOIN windows USING (size, phrase)
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit,
  count(DISTINCT hits.item_id) AS n_items,
  sha256(coalesce(string_agg(DISTINCT hits.item_id, ',' ORDER BY hits.item_id), ''))
    AS items_sha256,
  n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL GROUP BY doc_id, n_words
"""

TEXT_MEASURES = r"""
WITH texts AS (
  SELECT doc_id, coalesce(text, '') AS body,
    regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
    [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
      AS lines
  FROM documents
), phrases AS (
  SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
    unnest([words[i:i + 2] FOR i IN range(1, len(words) - 1)]) AS phrase
  FROM texts
), repeated AS (
  SELECT doc_id, unnest(range(start, start + 3)) AS place
  FROM (SELECT * FROM phrases QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1)
), counted AS (
  SELECT doc_id, count(DISTINCT place) AS places FROM repeated GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
  length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
  len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
  len(lines) - len(list_distinct(lines)) AS n_dup_lines,
  coalesce(places, 0) AS n_repeat_words,
  n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN counted USING (doc_id)
"""

COMMON_LINES = rf"""
WITH texts AS (
  SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), places AS (
  SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM texts
), keyed AS (
  SELECT *, translate(
    regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'), {_LOWERCASE_TRANSLATE_ARGS}) AS line_key
  FROM places
), judged AS (
  SELECT *, length(line_key) >= 40 AND count(DISTINCT doc_id) OVER holders >= 5
    AND doc_id < max(doc_id) OVER holders AS dropped
  FROM keyed WINDOW holders AS (PARTITION BY line_key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
  sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""
