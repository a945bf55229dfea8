"""Tests for the corpus operators' CLI commands."""

import pytest

from commentmill.cli import main
from commentmill.llm.commands import COMMANDS


@pytest.mark.parametrize(
    ("name", "other_table", "options"),
    [
        ("quality", None, ["--bands", '{"chunk_bytes": 512}']),
        ("near-duplicates", None, ["--rule", '{"min_percent": 100}']),
        ("licenses", None, []),
        ("languages", "documents", []),
        ("shard", None, ["--shards", "1"]),
        ("perplexity", "documents", []),
        ("leaks", "benchmark", []),
        ("toxicity", None, []),
    ],
)
def test_command_writes_one_row_per_document(
    spark, small_data, tmp_path, name, other_table, options
):
    input_paths = [
        f"{small_data.path}/{table}.parquet"
        for table in ("documents", other_table)
        if table
    ]
    assert main([name, *input_paths, f"{tmp_path}/out", *options], COMMANDS) == 0
    assert (
        spark.read.parquet(f"{tmp_path}/out").count()
        == small_data.sql("FROM documents").num_rows
    )


def test_mixes_single_source_and_verifies_token_files(spark, small_data, tmp_path):
    documents_path = f"{small_data.path}/documents.parquet"
    (tmp_path / "weights.json").write_text('{"src1": 1}')
    main(
        [
            "mix",
            documents_path,
            f"{tmp_path}/weights.json",
            f"{tmp_path}/mix",
            "--settings",
            '{"budget": 0.01}',
        ],
        COMMANDS,
    )
    assert {
        len(row.tokens) for row in spark.read.parquet(f"{tmp_path}/mix").collect()
    } == {128}
    main(["encode", documents_path, f"{tmp_path}/tokens"], COMMANDS)
    main(
        ["verify", f"{tmp_path}/tokens", "--save-report", f"{tmp_path}/report"],
        COMMANDS,
    )
    assert (
        spark.read.parquet(f"{tmp_path}/report").first().documents
        == small_data.sql("FROM documents").num_rows
    )
