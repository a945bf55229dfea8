"""DuckDB reference SQL for the training set queries that involve no randomness."""

NUMBERED_EXAMPLES = "(SELECT *, row_number() OVER (ORDER BY example_id) - 1 AS place FROM training_examples)"

TRAINING_SET_EXPORT = """
SELECT input_ids::VARCHAR AS input_ids, attention_mask::VARCHAR AS attention_mask, labels FROM training_examples
"""

DATASET_FINGERPRINT = f"""
SELECT count(*) AS row_count,
       coalesce(sum(('0x' || md5(concat_ws('|', input_ids, attention_mask, labels))[:15])::BIGINT), 0)::VARCHAR
       AS fingerprint
FROM ({TRAINING_SET_EXPORT})
"""

ASSIGN_BATCHES = f"""
SELECT example_id, place // 64 AS batch_no, (place % 64)::INT AS slot_no,
       (count(*) OVER (PARTITION BY batch_no))::INT AS batch_size
FROM {NUMBERED_EXAMPLES}
"""

PAD_BATCHES = f"""
SELECT example_id, place // 64 AS batch_no,
       (max(greatest(len(input_ids), len(attention_mask))) OVER (PARTITION BY batch_no))::INT AS width, labels,
       list_resize(input_ids, width, 0)::VARCHAR AS input_ids,
       list_resize(attention_mask, width, 0)::VARCHAR AS attention_mask
FROM {NUMBERED_EXAMPLES}
"""

PADDING_COST_BY_BATCH_SIZE = f"""
SELECT batch_size, count(DISTINCT place // batch_size) AS batches, sum(size)::BIGINT AS token_count,
       sum(width)::BIGINT AS padded_cells, (padded_cells - token_count) / padded_cells AS padding_share
FROM (SELECT *, max(size) OVER (PARTITION BY batch_size, place // batch_size) AS width
      FROM (SELECT place, len(input_ids) AS size, unnest([16, 32, 64, 128]) AS batch_size FROM {NUMBERED_EXAMPLES}))
GROUP BY batch_size
"""
