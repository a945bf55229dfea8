"""DuckDB reference SQL for the lake queries. The commit log is replayed from the start for every version."""

from commentmill.plans.tokens_sql import TOKENIZED_LAKE_CTES

LOG_STATES_CTE = """
commits AS (SELECT DISTINCT table_name, commit_version FROM lake_log),
actions AS (
    SELECT table_name, commit_version AS action_version, line_no, (entry ->> '$.add.path') IS NOT NULL AS live,
           coalesce(entry ->> '$.add.path', entry ->> '$.remove.path') AS file_name,
           (entry ->> '$.add.size')::BIGINT AS size_bytes
    FROM lake_log WHERE file_name IS NOT NULL),
states AS (
    SELECT * FROM commits JOIN actions USING (table_name) WHERE action_version <= commit_version
    QUALIFY row_number() OVER (
        PARTITION BY table_name, commit_version, file_name ORDER BY action_version DESC, line_no DESC) = 1),
latest AS (
    SELECT * FROM actions
    QUALIFY row_number() OVER (PARTITION BY table_name, file_name ORDER BY action_version DESC, line_no DESC) = 1)
"""

LAKE_LIVE_FILES = f"""
WITH {LOG_STATES_CTE} SELECT table_name, file_name, action_version AS added_version, size_bytes FROM latest WHERE live
"""

LAKE_SNAPSHOT_READ = f"""
WITH {LOG_STATES_CTE}
SELECT row_id, table_name, comment_text, labels
FROM lake_comments JOIN states USING (table_name, file_name) WHERE live AND commit_version = 0
"""

LAKE_VERSION_DIFF = f"""
WITH {LOG_STATES_CTE},
versions AS (
    SELECT table_name, file_name, 1 AS is_first FROM states WHERE live AND commit_version = 0
    UNION ALL
    SELECT table_name, file_name, 0 FROM latest WHERE live),
counted AS (
    SELECT table_name, comment_text, labels, sum(is_first)::BIGINT AS rows_before,
           sum(1 - is_first)::BIGINT AS rows_after
    FROM lake_comments JOIN versions USING (table_name, file_name) GROUP BY ALL)
SELECT *, CASE WHEN sum(rows_before) OVER same_text = sum(rows_after) OVER same_text THEN 'relabelled'
               WHEN rows_after > rows_before THEN 'added' ELSE 'removed' END AS change_kind
FROM counted WINDOW same_text AS (PARTITION BY table_name, comment_text) QUALIFY rows_before <> rows_after
"""

LAKE_STALE_FILE_AUDIT = f"""
WITH {LOG_STATES_CTE}
SELECT table_name, file_name, if(live IS NULL, 'uncommitted', 'removed') AS reason, action_version AS removed_version,
       count(*) AS row_count, count(*) FILTER (labels = 1) AS positives
FROM lake_comments LEFT JOIN latest USING (table_name, file_name)
WHERE table_name IN (SELECT table_name FROM lake_log) AND live IS NOT TRUE
GROUP BY ALL
"""

LAKE_COMMIT_HISTORY = f"""
WITH {LOG_STATES_CTE},
infos AS (
    SELECT table_name, commit_version, arg_max(entry -> '$.commitInfo', line_no) AS info FROM lake_log GROUP BY ALL),
sizes AS (
    SELECT table_name, commit_version, count(*) AS files, sum(size_bytes) AS bytes FROM states WHERE live GROUP BY ALL)
SELECT table_name, commit_version, epoch_ms((info ->> '$.timestamp')::BIGINT) AS committed_at,
       info ->> '$.operation' AS operation, info ->> '$.operationParameters.mode' AS write_mode,
       (info ->> '$.operationMetrics.execution_time_ms')::BIGINT AS execution_ms,
       (info ->> '$.operationMetrics.num_added_files')::BIGINT AS added_files,
       (info ->> '$.operationMetrics.num_removed_files')::BIGINT AS removed_files,
       (info ->> '$.operationMetrics.num_added_rows')::BIGINT AS added_rows,
       coalesce(files, 0) AS live_files, coalesce(bytes, 0)::BIGINT AS live_bytes
FROM infos LEFT JOIN sizes USING (table_name, commit_version)
"""

LAKE_TABLE_INSPECTION = f"""
WITH {LOG_STATES_CTE},
snapshots AS (
    SELECT DISTINCT table_name, 'first' AS snapshot_name, 0::BIGINT AS up_to FROM lake_log
    UNION ALL
    SELECT table_name, 'latest', max(commit_version) FROM lake_log GROUP BY table_name),
described AS (
    SELECT s.table_name, snapshot_name, up_to, count(DISTINCT commit_version) AS commits,
           arg_max(entry -> '$.metaData', [commit_version, line_no]) ->> '$.schemaString' AS declared,
           arg_max(entry -> '$.commitInfo', [commit_version, line_no]) ->> '$.operation' AS last_operation
    FROM snapshots s LEFT JOIN lake_log l ON l.table_name = s.table_name AND commit_version <= up_to GROUP BY ALL),
sizes AS (
    SELECT table_name, commit_version AS up_to, count(*) AS files, sum(size_bytes) AS bytes, sum(held) AS held
    FROM states LEFT JOIN (SELECT table_name, file_name, count(*) AS held FROM lake_comments GROUP BY ALL)
         USING (table_name, file_name)
    WHERE live GROUP BY ALL)
SELECT table_name, snapshot_name, up_to AS commit_version,
       array_to_string([(field ->> 'name') || ':' || (field ->> 'type')
                        FOR field IN json_extract(declared, '$.fields[*]')], ',') AS table_schema,
       coalesce(files, 0) AS live_files, coalesce(bytes, 0)::BIGINT AS live_bytes,
       coalesce(held, 0)::BIGINT AS live_rows, commits, last_operation
FROM described LEFT JOIN sizes USING (table_name, up_to)
"""

LAKE_LOG_HEALTH = """
SELECT table_name, max(commit_version) AS latest_version,
       latest_version + 1 - count(DISTINCT commit_version) AS missing_commits,
       max((entry ->> '$.protocol.minReaderVersion')::INT) AS reader_version,
       CASE WHEN missing_commits > 0 THEN 'missing_commits' WHEN reader_version > 1 THEN 'newer_protocol'
            WHEN max(json_array_length(entry, '$.metaData.partitionColumns')) > 0 THEN 'partitioned' END AS problem
FROM lake_log GROUP BY table_name
"""

LAKE_FILE_COLUMN_STATS = """
SELECT table_name, file_name, count(*) AS row_count,
       min(labels) AS min_label, max(labels) AS max_label, count(*) - count(labels) AS null_labels,
       min(comment_text) AS min_text, max(comment_text) AS max_text, count(*) - count(comment_text) AS null_texts
FROM lake_comments GROUP BY ALL
"""

SQL_OVER_LAKE_AND_STAGING = """
WITH l AS (SELECT table_name, count(*) AS n, count(*) FILTER (labels = 1) AS hits FROM lake_comments GROUP BY ALL),
     s AS (SELECT table_name, count(*) AS n, count(*) FILTER (labels = 1) AS hits FROM staging_batch GROUP BY ALL)
SELECT table_name, coalesce(l.n, 0) AS lake_rows, coalesce(l.hits, 0) AS lake_matches, l.hits / l.n AS lake_share,
       coalesce(s.n, 0) AS staging_rows, coalesce(s.hits, 0) AS staging_matches, s.hits / s.n AS staging_share
FROM l FULL JOIN s USING (table_name)
"""

LAKE_TO_STAGING_LOAD = f"""
WITH RECURSIVE {TOKENIZED_LAKE_CTES}
SELECT table_name, coalesce(staged, 0) AS rows_before, rows_before + count(*) AS rows_after, count(*) AS rows_inserted,
       sum(len(ids))::BIGINT AS token_count, sum(list_sum(ids))::BIGINT AS token_sum
FROM tokenized LEFT JOIN (SELECT table_name, count(*) AS staged FROM staging_batch GROUP BY ALL) USING (table_name)
GROUP BY table_name, staged
"""

STREAM_LAKE_COMMITS_TO_STAGING = f"""
WITH RECURSIVE {TOKENIZED_LAKE_CTES}, {LOG_STATES_CTE}
SELECT row_id, table_name, action_version AS added_version, labels,
       '{{' || array_to_string(ids, ',') || '}}' AS input_ids
FROM tokenized JOIN latest USING (table_name, file_name) WHERE live
"""
