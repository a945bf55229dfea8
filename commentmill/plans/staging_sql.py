"""DuckDB reference SQL for the validation, cleaning and production queries."""

_INTEGER_PATTERN = r"[ \t\r\n]*-?(0|[1-9][0-9]*)[ \t\r\n]*"
_INTEGER_ARRAY_PATTERN = (
    rf"[ \t\r\n]*\[({_INTEGER_PATTERN}(,{_INTEGER_PATTERN})*|[ \t\r\n]*)\][ \t\r\n]*"
)
_UUID_PATTERN = (
    "[0-9a-f]{8}-[0-9a-f]{4}-[1-5][0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}"
)


def _array_checks_sql(column: str, prefix: str) -> str:
    """Build SELECT expressions that parse and validate a serialized array column.

    DuckDB's JSON validation accepts trailing commas, so they are checked separately.
    """
    return rf"""
        translate({column}, '{{}}', '[]') AS {prefix}_text,
        [try_cast(digits AS INT) FOR digits IN regexp_extract_all({column}, '-?[0-9]+')] AS {prefix},
        regexp_full_match({prefix}_text, '{_INTEGER_ARRAY_PATTERN}') AND list_count({prefix}) = len({prefix}) AS {prefix}_converts,
        if({column} LIKE '{{%}}', {prefix}_text, {column}) AS {column}_json,
        CASE WHEN {column} IS NULL THEN 'missing'
             WHEN NOT json_valid({column}_json) OR regexp_matches({column}_json, ',\s*\]') THEN 'bad_json'
             WHEN json_type({column}_json) <> 'ARRAY' THEN 'not_array'
             WHEN json_array_length({column}_json) = 0 THEN 'empty'
             ELSE 'none' END AS {prefix}_problem"""


ARRAY_CHECKS = f"""
    {_array_checks_sql("input_ids", "ids")}, {_array_checks_sql("attention_mask", "mask")},
    coalesce(ids_text LIKE '[%]' AND mask_text LIKE '[%]', false) AS bracketed,
    bracketed AND ids_converts AND mask_converts AS clean
"""


def rule_checks_sql(
    table: str, brackets: str, with_id: bool = False, batch_key: str = "true"
) -> str:
    """Build SQL returning one row per input row and rule, with the ``value`` and an ``unexpected`` flag."""
    opening, closing = brackets
    element_patterns = {"input_ids": "[0-9]+", "attention_mask": "[01]"}
    patterns = {
        name: rf"\s*\{opening}\s*{element}(\s*,\s*{element})*\s*\{closing}\s*"
        for name, element in element_patterns.items()
    }
    patterns |= {"id": _UUID_PATTERN} if with_id else {}
    rules = [(name, "not_null", f"{name} IS NULL") for name in ["labels", *patterns]]
    rules += [("labels", "in_set", "labels NOT IN (0, 1)")]
    rules += [
        (name, "pattern", f"NOT regexp_full_match({name}, '{pattern}')")
        for name, pattern in patterns.items()
    ]
    rules += (
        [("id", "unique", f"count(id) OVER (PARTITION BY {batch_key}, id) > 1")]
        if with_id
        else []
    )
    return " UNION ALL ".join(
        f"""SELECT *, '{column}' AS column_name, '{rule}' AS rule_name, {column}::VARCHAR AS value,
                   {failure_condition} AS unexpected FROM {table}"""
        for column, rule, failure_condition in rules
    )


RULE_METRICS = """
    column_name, rule_name, count(*) AS element_count,
    count(*) FILTER (value IS NULL AND rule_name <> 'not_null') AS missing_count,
    count(*) FILTER (unexpected) AS unexpected_count,
    100 * unexpected_count / nullif(element_count - missing_count, 0) AS unexpected_percent,
    unexpected_count = 0 AS success
"""

STAGING_TABLE_VALIDATION = f"""
SELECT table_name, {RULE_METRICS} FROM ({rule_checks_sql("staging_batch", "{}")})
GROUP BY table_name, column_name, rule_name
"""

STAGING_FILE_VALIDATION = f"""
SELECT file_path, {RULE_METRICS} FROM ({rule_checks_sql("staging_stream", "[]", True, "file_path")})
WHERE ends_with(file_path, 'streaming.csv') GROUP BY file_path, column_name, rule_name
"""

STREAM_STAGING_VALIDATION = f"""
SELECT {RULE_METRICS} FROM ({rule_checks_sql("staging_stream", "[]", True)}) GROUP BY column_name, rule_name
"""

FAILING_ROWS_QUARANTINE = f"""
SELECT staged_id, column_name, rule_name, table_name, value AS bad_value
FROM ({rule_checks_sql("staging_batch", "{}")}) WHERE unexpected
"""

UNEXPECTED_VALUE_COUNTS = f"""
SELECT *, (row_number() OVER (
           PARTITION BY table_name, column_name, rule_name ORDER BY row_count DESC, bad_value))::INT AS value_rank
FROM (SELECT table_name, column_name, rule_name, bad_value, count(*) AS row_count
      FROM ({FAILING_ROWS_QUARANTINE}) GROUP BY ALL)
QUALIFY value_rank <= 20
"""

REPEATED_ID_REPORT = """
SELECT id, count(*) AS row_count, count(DISTINCT file_path) AS file_count,
       count(DISTINCT (labels, input_ids, attention_mask)) AS content_count
FROM staging_stream WHERE id IS NOT NULL GROUP BY id HAVING row_count > 1
"""

STAGING_PREVIEW = """
SELECT * FROM staging_batch QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY staged_id) <= 5
"""

INVALID_ARRAY_ROWS = f"""
SELECT staged_id, table_name, labels, input_ids_json, attention_mask_json, ids_problem, mask_problem
FROM (SELECT *, {ARRAY_CHECKS} FROM staging_batch) WHERE ids_problem <> 'none' OR mask_problem <> 'none'
"""

ARRAY_CHECK_AGREEMENT = f"""
SELECT table_name,
       staged_id NOT IN (SELECT staged_id FROM ({FAILING_ROWS_QUARANTINE}) WHERE column_name <> 'labels') AS fits_suite,
       ids_problem = 'none' AND mask_problem = 'none' AS passes_source_test, clean AS converts, count(*) AS row_count
FROM (SELECT *, {ARRAY_CHECKS} FROM staging_batch) GROUP BY ALL
"""

TYPE_CONTRACT_REPORT = f"""
WITH facts AS (SELECT *, {ARRAY_CHECKS} FROM staging_batch),
checks(table_name, column_name, declared_type, actual_type, converts) AS (
    SELECT table_name, 'labels', 'bigint', 'bigint', labels = labels FROM facts
    UNION ALL SELECT table_name, 'input_ids', 'array<int>', 'string', ids_converts FROM facts
    UNION ALL SELECT table_name, 'attention_mask', 'array<int>', 'string', mask_converts FROM facts)
SELECT table_name, column_name, declared_type, actual_type, declared_type = actual_type AS types_match,
       count(converts) AS checked_values, count(*) FILTER (NOT converts) AS unconvertible_values
FROM checks GROUP BY ALL
"""

CLEAN_ROWS_WITHOUT_LOAD_TIME = f"""
SELECT staged_id, table_name, labels, ids::VARCHAR AS input_ids, mask::VARCHAR AS attention_mask,
       len(ids)::INT AS token_count
FROM (SELECT *, {ARRAY_CHECKS} FROM staging_batch) WHERE clean
"""

GATED_PRODUCTION_BUILD = f"""
SELECT table_name, count(*) AS source_rows, count(*) - count(labels) AS null_labels,
       count(*) FILTER (labels NOT IN (0, 1)) AS bad_labels, count(*) - count(input_ids) AS null_ids,
       count(*) - count(attention_mask) AS null_masks,
       count(*) FILTER (ids_problem <> 'none' OR mask_problem <> 'none') AS invalid_arrays,
       CASE WHEN null_labels + bad_labels + null_ids + null_masks + invalid_arrays > 0 THEN 'skipped'
            WHEN bool_or(bracketed AND NOT clean) THEN 'failed' ELSE 'built' END AS status,
       if(status = 'built', count(*) FILTER (clean), NULL) AS built_rows,
       if(status = 'built', coalesce(sum(len(ids)) FILTER (clean), 0), NULL)::BIGINT AS built_tokens
FROM (SELECT *, {ARRAY_CHECKS} FROM staging_batch) GROUP BY table_name
"""

ALL_STAGING_TO_PRODUCTION = f"""
WITH sources AS (
    SELECT 'batch' AS origin, table_name AS source_name, labels, input_ids, attention_mask FROM staging_batch
    UNION ALL
    SELECT 'stream', file_path, labels, input_ids, attention_mask FROM staging_stream
    WHERE ends_with(file_path, 'streaming.csv'))
SELECT origin, source_name, count(*) AS source_rows, count(*) FILTER (NOT clean) AS bad_array_rows,
       count(*) FILTER (clean AND kept IS NOT TRUE) AS bad_label_rows, count(*) FILTER (kept) AS kept_rows,
       count(*) FILTER (kept AND labels = 1) AS positives,
       coalesce(sum(len(ids)) FILTER (kept), 0)::BIGINT AS token_count
FROM (SELECT *, {ARRAY_CHECKS}, clean AND labels IN (0, 1) AS kept FROM sources) GROUP BY ALL
"""

LABEL_SELECTIVE_READ = """
SELECT example_id, labels, input_ids::VARCHAR AS input_ids, attention_mask::VARCHAR AS attention_mask,
       make_timestamp(epoch_us(loaded_at)) AS loaded_at
FROM training_examples WHERE labels = 1
"""

EXACT_TABLE_STATISTICS = """
WITH cells(column_name, content, magnitude) AS (
    SELECT 'example_id', example_id::VARCHAR, example_id FROM training_examples
    UNION ALL SELECT 'labels', labels::VARCHAR, labels FROM training_examples
    UNION ALL SELECT 'input_ids', input_ids::VARCHAR, len(input_ids) FROM training_examples
    UNION ALL SELECT 'attention_mask', attention_mask::VARCHAR, len(attention_mask) FROM training_examples)
SELECT column_name, count(*) AS row_count, count(*) - count(content) AS null_count, min(magnitude) AS min_value,
       max(magnitude) AS max_value, count(DISTINCT content) AS distinct_values
FROM cells GROUP BY column_name
"""
