"""DuckDB reference SQL for the tokenization queries. Implements WordPiece in SQL without a tokenizer library."""

_SPECIAL_TOKEN_PATTERN = r"\[(?:PAD|UNK|CLS|SEP|MASK)\]"
# Characters tokenized as standalone words: punctuation, ASCII symbols and CJK ideographs.
_SINGLE_CHAR_TOKEN_RANGES = r"\p{P}!-/:-@\[-`{-~\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{2CEAF}\x{2F800}-\x{2FA1F}"
_CONTROL_CHAR_PATTERN = r"[\x{FFFD}\p{Cc}\p{Cf}\p{Co}]"

# CTEs for a WITH RECURSIVE clause. They read `source`, which must have a `text` column, and produce `tokenized`.
TOKENIZED_CTES = rf"""
texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, text FROM (SELECT DISTINCT text FROM source WHERE text IS NOT NULL)),
segments AS (
    SELECT text_no, unnest(parts) AS part, generate_subscripts(parts, 1) AS part_no, unnest(specials) AS special
    FROM (SELECT text_no, regexp_split_to_array(text, '{_SPECIAL_TOKEN_PATTERN}') AS parts,
                 regexp_extract_all(text, '{_SPECIAL_TOKEN_PATTERN}') AS specials FROM texts)),
normalised AS (
    SELECT *, lower(strip_accents(regexp_replace(regexp_replace(part, '[\t\n\r]', ' ', 'g'), '{_CONTROL_CHAR_PATTERN}', '', 'g')))
              AS plain
    FROM segments),
words AS (
    SELECT text_no, part_no, unnest(found) AS word, generate_subscripts(found, 1) AS word_no
    FROM (SELECT *, regexp_extract_all(plain, '[{_SINGLE_CHAR_TOKEN_RANGES}]|[^\p{{Z}}{_SINGLE_CHAR_TOKEN_RANGES}]+') || [special] AS found
          FROM normalised)),
longest AS (
    SELECT word, start, max(size) AS size, arg_max(token_index, size) AS id
    FROM (SELECT word, start, unnest(range(1, length(word) - start + 2)) AS size
          FROM (SELECT word, unnest(range(1, length(word) + 1)) AS start
                FROM (SELECT DISTINCT word FROM words WHERE length(word) <= 100)))
    JOIN wordpiece_vocab ON token = if(start > 1, '##', '') || substr(word, start, size)
    GROUP BY word, start),
walk AS (
    SELECT word, 1 + size AS next_start, [id] AS ids FROM longest WHERE start = 1
    UNION ALL
    SELECT walk.word, next_start + size, ids || [id]
    FROM walk JOIN longest ON longest.word = walk.word AND start = next_start),
text_pieces AS (
    SELECT text_no, flatten(list(coalesce(ids, [100]) ORDER BY part_no, word_no)) AS found
    FROM words LEFT JOIN (SELECT * FROM walk WHERE next_start > length(word)) USING (word)
    WHERE word IS NOT NULL
    GROUP BY text_no),
tokenized AS (
    SELECT source.*, coalesce(found, []) AS pieces, [101] || pieces[:510] || [102] AS ids, [1 FOR id IN ids] AS mask
    FROM source LEFT JOIN texts USING (text) LEFT JOIN text_pieces USING (text_no))
"""

TOKENIZED_LAKE_CTES = (
    f"source AS (SELECT *, comment_text AS text FROM lake_comments), {TOKENIZED_CTES}"
)

TOKENIZE_COMMENTS = f"""
WITH RECURSIVE {TOKENIZED_LAKE_CTES}
SELECT row_id, labels, '{{' || array_to_string(ids, ',') || '}}' AS input_ids,
       '{{' || array_to_string(mask, ',') || '}}' AS attention_mask
FROM tokenized
"""

TOKENIZE_SQL_FUNCTION = f"""
WITH RECURSIVE source AS (SELECT doc_id, text FROM documents), {TOKENIZED_CTES}
SELECT doc_id, ids::VARCHAR AS input_ids, mask::VARCHAR AS attention_mask FROM tokenized
"""

LABEL_TOKEN_SUMMARY = f"""
WITH RECURSIVE source AS (SELECT toxic, text FROM documents JOIN labels USING (doc_id)), {TOKENIZED_CTES}
SELECT toxic::BIGINT AS labels, count(*) AS row_count, sum(len(ids))::BIGINT AS token_count,
       count(*) FILTER (len(ids) = 512) AS rows_at_limit
FROM tokenized GROUP BY toxic
"""

TRUNCATION_LOSS_REPORT = f"""
WITH RECURSIVE {TOKENIZED_LAKE_CTES}
SELECT table_name, count(*) AS row_count, count(*) FILTER (len(pieces) = 0) AS empty_rows,
       count(*) FILTER (len(pieces) > 510) AS truncated_rows, sum(len(pieces))::BIGINT AS total_pieces,
       sum(len(pieces[511:]))::BIGINT AS cut_pieces,
       sum(len([id FOR id IN pieces IF id = 100]))::BIGINT AS unknown_pieces, max(len(pieces)) AS max_pieces
FROM tokenized GROUP BY table_name
"""
