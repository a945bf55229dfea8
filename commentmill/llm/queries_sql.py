"""DuckDB reference SQL for the corpus query results that are implementation-independent."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWER_CASE_WORDS_CTE = f"""
worded AS (
    SELECT doc_id, {_WORDS_SQL} AS words
    FROM (SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
          FROM documents))
"""
# CRC32 of the id's decimal string, computed bit by bit.
_ID_CHECKSUM_SQL = """
xor(4294967295, list_reduce(
    flatten([[(ascii(digit) >> place) & 1 FOR place IN range(8)] FOR digit IN string_split(doc_id::VARCHAR, '')]),
    lambda crc, bit: xor(crc >> 1, xor(crc & 1, bit) * 3988292384), 4294967295))
"""

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE {_LOWER_CASE_WORDS_CTE},
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[place:place + 2], ' ') FOR place IN range(1, greatest(len(words) - 1, 2))])
               AS shingle
    FROM worded WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT one.doc_id, other.doc_id AS other_id FROM sized one JOIN sized other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))),
reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reachable.doc_id, other_id FROM reachable JOIN links ON links.doc_id = reached)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reachable JOIN sizes USING (doc_id) GROUP BY doc_id, size
"""

UNIGRAM_SCORES = f"""
WITH {_LOWER_CASE_WORDS_CTE},
tokens AS (SELECT doc_id, {_ID_CHECKSUM_SQL} % 5 = 1 AS held_out, unnest(words || [' end']) AS token FROM worded),
counts AS (SELECT token, count(*) AS uses FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(uses), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(uses) AS n_known, train_tokens,
       sum(log10((coalesce(uses, 0) + 0.5) / (train_tokens + 0.5 * (kinds + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL
"""

MIX_TARGETS = f"""
WITH RECURSIVE sized AS (SELECT doc_id, source, len({_WORDS_SQL}) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           1 + (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 AS weight
    FROM sized GROUP BY source),
rates AS (
    SELECT 0::DOUBLE AS words_per_weight
    UNION
    SELECT (SELECT (sum(source_size) - sum(if(weight * words_per_weight > 3 * source_size, 3 * source_size, 0)))
                   / sum(weight) FILTER (weight * words_per_weight <= 3 * source_size) FROM sources)
    FROM rates)
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(words_per_weight) FROM rates)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""
