"""DuckDB reference SQL for the CSV queries. Each file is parsed as a single string with regular expressions."""

from commentmill.plans.tokens_sql import TOKENIZED_CTES

CSV_RECORDS_CTE = r"""
contents AS (
    SELECT file_name,
           regexp_replace(string_agg(line_text || chr(10), '' ORDER BY line_no), '^\x{FEFF}', '') AS content
    FROM csv_lines WHERE ends_with(file_name, '.csv') GROUP BY file_name),
record_texts AS (
    SELECT file_name, generate_subscripts(found, 1) AS record_no, regexp_replace(unnest(found), '\r?\n$', '') AS record
    FROM (SELECT file_name, regexp_extract_all(content, '(?:"[^"]*"|[^"\n])*\n') AS found FROM contents)),
split AS (
    SELECT file_name, record_no,
           [if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM record_texts WHERE record <> ''),
files AS (
    SELECT file_name, file_name[:-5] AS table_name, min(record_no) AS header_no, arg_min(fields, record_no) AS header,
           closed AND coalesce(max(len(fields)) = len(header), true) AS readable
    FROM (SELECT file_name, len(regexp_extract_all(content, '"')) % 2 = 0 AS closed FROM contents)
    LEFT JOIN split USING (file_name)
    GROUP BY file_name, closed),
records AS (
    SELECT file_name, [if(field IN ('', 'NA', 'null'), NULL, field) FOR field IN fields] AS cells,
           cells[list_position(header, 'comment_text')] AS comment_text,
           cells[list_position(header, 'labels')] AS label_text,
           if(regexp_full_match(label_text, ' *[+-]?[0-9]+ *'), try_cast(label_text AS BIGINT), NULL) AS labels
    FROM split JOIN files USING (file_name) WHERE readable AND record_no > header_no)
"""

CSV_RECORD_SCAN = (
    f"WITH {CSV_RECORDS_CTE} SELECT file_name, comment_text, labels FROM records"
)

CSV_FOLDER_TO_LAKE = f"""
WITH {CSV_RECORDS_CTE}
SELECT table_name, 'written' AS status, count(cells) AS row_count, count(cells) - count(comment_text) AS null_texts,
       count(cells) - count(labels) AS null_labels, count(*) FILTER (labels = 1) AS positives,
       coalesce(sum(length(comment_text)), 0)::BIGINT AS text_chars
FROM files LEFT JOIN records USING (file_name) WHERE readable GROUP BY table_name
UNION ALL BY NAME
SELECT table_name, 'failed' AS status FROM files WHERE NOT readable
"""

CSV_APPEND_BY_NAME = f"""
WITH {CSV_RECORDS_CTE},
statuses AS (
    SELECT file_name, CASE WHEN NOT readable THEN 'unreadable'
                           WHEN list_has_all(header, ['comment_text', 'labels']) THEN 'appended'
                           ELSE 'missing_column' END AS status
    FROM files)
SELECT statuses.file_name, status, count(cells) - count(label_text) + count(labels) AS appended_rows,
       count(label_text) - count(labels) AS rejected_rows, count(*) FILTER (labels = 1) AS positives
FROM statuses LEFT JOIN records ON records.file_name = statuses.file_name AND status = 'appended'
GROUP BY ALL
"""

CSV_TO_TRAINING_SET = f"""
WITH RECURSIVE {CSV_RECORDS_CTE}, source AS (SELECT file_name, labels, comment_text AS text FROM records), {TOKENIZED_CTES},
staged AS (
    SELECT table_name, count(ids) AS staged_rows, count(*) FILTER (labels IN (0, 1)) AS exported_rows,
           count(*) FILTER (labels = 1) AS positives, coalesce(sum(len(ids)), 0)::BIGINT AS token_count,
           coalesce(sum(list_sum(ids)), 0)::BIGINT AS token_sum
    FROM files LEFT JOIN tokenized USING (file_name) WHERE readable GROUP BY table_name)
SELECT table_name, 'exported' AS status, * EXCLUDE (table_name) FROM staged WHERE exported_rows = staged_rows
UNION ALL BY NAME
SELECT table_name, 'skipped' AS status, staged_rows FROM staged WHERE exported_rows < staged_rows
UNION ALL BY NAME
SELECT table_name, 'unreadable' AS status FROM files WHERE NOT readable
"""
