"""DuckDB reference SQL for the CDC queries, evaluated over the whole topic as a single batch."""

from commentmill.plans.staging_sql import RULE_METRICS, rule_checks_sql
from commentmill.plans.tokens_sql import TOKENIZED_CTES

MESSAGES_CTE = """
payloads AS (
    SELECT *, broker_ts < TIMESTAMPTZ '2025-02-15 12:00:00+00' AS earlier,
           if(json_valid(msg_value), msg_value, NULL) -> '$.payload' AS payload
    FROM (SELECT DISTINCT * FROM change_events)),
messages AS (
    SELECT *, payload ->> '$.op' AS op,
           CASE WHEN msg_value IS NULL THEN NULL
                WHEN NOT json_valid(msg_value) THEN 'bad_json'
                WHEN json_type(payload) IS DISTINCT FROM 'OBJECT' THEN 'no_payload'
                WHEN op IS NULL OR op NOT IN ('c', 'r', 'u', 'd') THEN 'unknown_op'
                WHEN op IN ('c', 'r', 'u') AND json_type(payload, '$.after') IS DISTINCT FROM 'OBJECT'
                  OR op IN ('u', 'd') AND json_type(payload, '$.before') IS DISTINCT FROM 'OBJECT'
                THEN 'missing_image' END AS reason,
           msg_value IS NOT NULL AND reason IS NULL AS is_valid
    FROM payloads),
changes AS (
    SELECT *, (payload ->> '$.ts_ms')::BIGINT AS ts_ms, payload ->> '$.after.comment_text' AS text,
           (payload ->> if(op = 'd', '$.before.labels', '$.after.labels'))::BIGINT AS labels
    FROM messages WHERE is_valid)
"""


def _replica_sql(condition: str) -> str:
    return f"""
        SELECT * FROM changes WHERE source_key IS NOT NULL AND {condition}
        QUALIFY row_number() OVER (PARTITION BY source_key ORDER BY msg_offset DESC, partition_no DESC) = 1
                AND op <> 'd'"""


CURRENT_ROWS = f"({_replica_sql('true')}) UNION ALL SELECT * FROM changes WHERE source_key IS NULL AND op IN ('c', 'r')"

CHANGE_EVENT_DECODE = f"""
WITH {MESSAGES_CTE},
kinds(op, change_kind, image) AS (VALUES
    ('c', 'insert', '$.after'), ('r', 'insert', '$.after'), ('u', 'update_before', '$.before'),
    ('u', 'update_after', '$.after'), ('d', 'delete', '$.before'))
SELECT partition_no, msg_offset, change_kind, source_key, op, payload ->> (image || '.comment_text') AS comment_text,
       (payload ->> (image || '.labels'))::BIGINT AS labels, epoch_ms(ts_ms) AS changed_at
FROM changes JOIN kinds USING (op)
"""

CHANGE_EVENT_QUARANTINE = f"""
WITH {MESSAGES_CTE}
SELECT partition_no, msg_offset, source_key, make_timestamp(epoch_us(broker_ts)) AS broker_ts, reason, msg_value
FROM messages WHERE reason IS NOT NULL
"""

CHANGE_STRICT_STOP_REPORT = f"""
WITH {MESSAGES_CTE}
SELECT partition_no, if(bool_or(blocked), 'stopped', 'complete') AS status,
       min(msg_offset) FILTER (blocked) AS stop_offset,
       count(*) FILTER (is_valid AND NOT blocked) AS accepted_messages, count(*) FILTER (blocked) AS blocked_messages
FROM (SELECT *, count(reason) OVER (PARTITION BY partition_no ORDER BY msg_offset) > 0 AS blocked FROM messages)
GROUP BY partition_no
"""

CHANGE_STREAM_KEYED_UPSERT = f"""
WITH {MESSAGES_CTE} SELECT source_key, msg_offset, op, text AS comment_text, labels FROM ({_replica_sql("true")})
"""

CHANGE_BATCH_MERGE = f"""
WITH {MESSAGES_CTE}, was AS ({_replica_sql("earlier")}), now AS ({_replica_sql("true")})
SELECT source_key,
       CASE WHEN was.op IS NULL AND now.op IS NOT NULL THEN 'inserted'
            WHEN was.op IS NOT NULL AND now.op IS NULL THEN 'deleted'
            WHEN was.msg_offset <> now.msg_offset OR was.partition_no <> now.partition_no THEN 'updated'
            ELSE 'unchanged' END AS outcome,
       was.labels AS labels_before, now.labels AS labels_after, now.text AS text_after
FROM (SELECT DISTINCT source_key FROM changes WHERE source_key IS NOT NULL AND NOT earlier)
LEFT JOIN was USING (source_key) LEFT JOIN now USING (source_key)
"""

STAGING_TABLE_WITHOUT_IDS = f"""
WITH RECURSIVE {MESSAGES_CTE}, source AS ({CURRENT_ROWS}), {TOKENIZED_CTES}
SELECT partition_no, msg_offset, source_key, labels, ids::VARCHAR AS input_ids, mask::VARCHAR AS attention_mask
FROM tokenized
"""

CHANGE_STREAM_VALIDATION = f"""
WITH exported AS MATERIALIZED (SELECT uuid()::VARCHAR AS id, * FROM ({STAGING_TABLE_WITHOUT_IDS}))
SELECT {RULE_METRICS} FROM ({rule_checks_sql("exported", "[]", True)}) GROUP BY column_name, rule_name
"""

CHANGE_STREAM_TO_PRODUCTION = f"""
WITH RECURSIVE {MESSAGES_CTE}, source AS ({CURRENT_ROWS}), {TOKENIZED_CTES}
SELECT if(labels IN (0, 1), 'production', 'quarantine') AS destination, labels, count(*) AS row_count,
       sum(len(ids))::BIGINT AS token_count, sum(list_sum(ids))::BIGINT AS token_sum,
       count(*) FILTER (len(ids) = 512) AS rows_at_limit
FROM tokenized GROUP BY ALL
"""

CHANGE_STREAM_RESUME = f"""
WITH RECURSIVE {MESSAGES_CTE}, source AS (SELECT * FROM changes WHERE op IN ('c', 'r')), {TOKENIZED_CTES}
SELECT if(earlier, 1, 2) AS run_no, partition_no, count(*) AS appended_rows, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset, count(*) FILTER (labels = 1) AS positives, sum(len(ids))::BIGINT AS token_count
FROM tokenized GROUP BY ALL
"""

STREAM_STAGING_RECONCILIATION = f"""
WITH RECURSIVE {MESSAGES_CTE},
source AS (SELECT 1 AS run_no, * FROM ({_replica_sql("earlier")}) UNION ALL SELECT 2, * FROM ({_replica_sql("true")})),
{TOKENIZED_CTES},
operational AS (SELECT unnest([1, 2]) AS run_no, source_key, labels, ids FROM tokenized WHERE tokenized.run_no = 2)
SELECT run_no, source_key,
       CASE WHEN staged.ids IS NULL THEN 'missing' WHEN operational.ids IS NULL THEN 'orphaned'
            WHEN staged.ids <> operational.ids THEN 'ids_differ'
            WHEN staged.labels IS DISTINCT FROM operational.labels THEN 'label_differs' ELSE 'equal' END AS outcome,
       operational.labels AS source_labels, staged.labels AS staged_labels, len(staged.ids)::INT AS staged_tokens
FROM operational FULL JOIN tokenized staged USING (run_no, source_key)
"""

CHANGE_ACTIVITY_WINDOWS = f"""
WITH {MESSAGES_CTE}
SELECT time_bucket(INTERVAL 10 MINUTE, make_timestamp(changed_us)) AS window_start, op, count(*) AS messages,
       count(*) FILTER (labels = 1) AS positives,
       max(floor((epoch_us(broker_ts) - changed_us) / 1000))::BIGINT AS max_lag_ms
FROM (SELECT *, coalesce(ts_ms * 1000, epoch_us(broker_ts)) AS changed_us FROM changes) GROUP BY ALL
"""

IDS_OF_SCORED_MESSAGES = f"""
WITH RECURSIVE {MESSAGES_CTE}, source AS (SELECT * FROM changes WHERE op <> 'd'), {TOKENIZED_CTES}
SELECT partition_no, msg_offset, source_key, ids FROM tokenized
"""
