"""A synthetic, skewed copy of the sample tables, with edge-case names and a third of the rows on one hot key."""

from pathlib import Path

import pyarrow.parquet as pq

from tests.support import Dataset

_EDGE_CASE_NAMES = [
    "a b/c=%25+",
    "",
    "NULL",
    "007",
    "_hidden",
    ".dot",
    "it''s `x`",
    "2025-01-01",
    "[*]{a,b}",
    "Tab",
    "tab",
    "é",
]


def _edge_case_name_sql(name_expr: str) -> str:
    """Build a SQL expression that replaces names ending in a small number with edge-case names."""
    choices = ", ".join(f"'{choice}'" for choice in _EDGE_CASE_NAMES)
    return rf"coalesce([{choices}][try_cast(regexp_extract({name_expr}, '^[a-z_]+(\d+)$', 1) AS INT)], {name_expr})"


def _duplicate_rows_sql(table: str, predicate: str) -> str:
    return f"""
        FROM {table} UNION ALL
        SELECT one.* FROM (FROM {table} WHERE {predicate} ORDER BY ALL LIMIT 1) one,
                          range((SELECT count(*) // 2 FROM {table}))"""


_SKEW_QUERIES = {
    "csv_lines": f"""
        SELECT * REPLACE (if(file_name LIKE '%.csv', {_edge_case_name_sql("file_name[:-5]")} || '.csv', file_name) AS file_name)
        FROM csv_lines""",
    "lake_comments": f"SELECT * REPLACE ({_edge_case_name_sql('table_name')} AS table_name) FROM lake_comments",
    "lake_log": f"SELECT * REPLACE ({_edge_case_name_sql('table_name')} AS table_name) FROM lake_log",
    "staging_batch": f"SELECT * REPLACE ({_edge_case_name_sql('table_name')} AS table_name) FROM staging_batch",
    "staging_stream": _duplicate_rows_sql(
        "staging_stream", "id IS NOT NULL AND file_path LIKE '%streaming.csv'"
    ),
    "change_events": _duplicate_rows_sql(
        "(SELECT * REPLACE (if(partition_no = 0, -1, source_key) AS source_key) FROM change_events)",
        "source_key = -1 AND json_valid(msg_value)",
    ),
    "run_logits": _duplicate_rows_sql(
        "(SELECT * REPLACE (if(example_id % 3 = 0, -0.0::DOUBLE, logit) AS logit) FROM run_logits)",
        "phase = 'val' AND labels = 1 AND isfinite(logit)",
    ),
    "metric_samples": _duplicate_rows_sql(
        "(SELECT * REPLACE (if(md5(instance) < '6', '', instance) AS instance) FROM metric_samples)",
        "cpu_mode = 'idle' AND isfinite(reading)",
    ),
}


def write_skewed_tables(source: Dataset, folder: Path) -> Dataset:
    """Copy every source table to the folder, applying its skew query if it has one."""
    for path in Path(source.path).glob("*.parquet"):
        pq.write_table(
            source.sql(_SKEW_QUERIES.get(path.stem, f"FROM {path.stem}")),
            folder / path.name,
        )
    return Dataset(folder)
