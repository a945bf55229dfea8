"""End-to-end CLI tests, from raw file ingestion to scoring."""

import json

import pytest

from commentmill.cli import COMMANDS, MAX_PRINTED_ROWS, main
from commentmill.plans import changes_sql, metrics_sql
from tests.onnx_model import write_model_folder
from tests.support import DeltaFolder


@pytest.fixture
def run(spark, capsys):
    """Yield a function that runs a CLI command and parses its output as sorted table rows, falling back to JSON."""

    def run_command(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        stdout = capsys.readouterr().out
        rows = [
            [cell.strip() for cell in line.split("|")[1:-1]]
            for line in stdout.splitlines()
            if line[:1] == "|"
        ]
        return sorted(rows[1:]) if rows else json.loads(stdout or "null")

    yield run_command
    for namespace in ("staging", "production"):
        spark.sql(f"DROP NAMESPACE IF EXISTS {namespace} CASCADE")


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_has_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([name, "--help"])
    assert capsys.readouterr().out.startswith(f"usage: commentmill {name}")


def test_pipeline_from_landing_folder_to_scores(run, small_data, tmp_path):
    vocabulary, weights = (
        f"{small_data.path}/{name}.parquet"
        for name in ("wordpiece_vocab", "model_weights")
    )
    landing, lake, warehouse, models = (
        tmp_path / name for name in ("drop", "lake", "warehouse", "models")
    )
    landing.mkdir()
    (landing / "forum.csv").write_text(
        "comment_text,labels\n" + "bal bam,0\ndro dru,1\n" * 10
    )

    assert run("ingest", landing, tmp_path / "local")[0][:2] == ["forum", "written"]
    run("copy-lake", tmp_path / "local", lake)
    assert run("discover", lake) == [["forum", "false", "1", "20"]]
    run("load-staging", lake, vocabulary, warehouse)
    assert run("load-staging", lake, vocabulary, warehouse, "--replace")[0][:4] == [
        "forum",
        "20",
        "0",
        "20",
    ]
    assert [
        row[-1] for row in run("validate-staging", warehouse, tmp_path / "results")
    ] == ["true"] * 6
    statement = "SELECT count(*) FROM staged WHERE labels = :label"
    assert run("sql", lake, warehouse, statement, "--parameters", '{"label": 1}') == [
        ["10"]
    ]
    assert run("build", warehouse)[0][-3:] == ["built", "20", "80"]
    assert run("export", warehouse, "forum", tmp_path / "export") == [
        ["0", "10"],
        ["1", "10"],
    ]
    assert run("batches", warehouse, "forum", tmp_path / "batches") == [
        ["train", "14"],
        ["val", "6"],
    ]

    epochs = run(
        "train", warehouse, "forum", weights, models, "--settings", '{"epochs": 2}'
    )
    assert [row[:3] for row in epochs] == [["1", "14", "6"], ["2", "14", "6"]]
    assert run("resume", next((models / "runs").iterdir()), models) == epochs
    assert (
        run("retrain", warehouse, "forum", weights, models, tmp_path / "mirror")[
            "model_version"
        ]
        == 3
    )
    assert sorted((row[1], row[5]) for row in run("runs", models)) == [
        ("1", "1"),
        ("2", "1"),
        ("2", "2"),
    ]
    assert [
        row[-1]
        for row in run("baseline", warehouse, "forum", weights, tmp_path / "baseline")
    ] == ["1.0", "1.0"]
    assert (
        sum(
            int(row[-1])
            for row in run("score", lake, vocabulary, models, tmp_path / "scores")
        )
        == 20
    )
    topic = f"{small_data.path}/change_events.parquet"
    flag_counts = run(
        "stream-scores",
        topic,
        vocabulary,
        models,
        tmp_path / "flags",
        tmp_path / "progress",
    )
    assert (
        sum(int(count) for _, count in flag_counts)
        == small_data.sql(changes_sql.IDS_OF_SCORED_MESSAGES).num_rows
    )
    with pytest.raises(LookupError, match="no production table"):
        run("export", warehouse, "unknown", tmp_path / "export")


def test_invalid_data_sets_exit_status_without_blocking_other_tables(
    run, small_data, tmp_path
):
    landing = tmp_path / "drop"
    warehouse = tmp_path / "warehouse"
    landing.mkdir()
    (landing / "good.csv").write_text("comment_text,labels\nbal,1\n")
    (landing / "odd.csv").write_text("comment_text,labels\nbal,7\nbam,7\n")
    paths = (
        landing,
        f"{small_data.path}/wordpiece_vocab.parquet",
        tmp_path / "lake",
        warehouse,
        tmp_path / "exports",
    )
    outcomes = run("csv-to-training-sets", *paths, status=1)
    assert [row[:2] for row in outcomes] == [["good", "exported"], ["odd", "skipped"]]
    run("validate-staging", warehouse, tmp_path / "results", status=1)
    assert run("unexpected-values", warehouse) == [
        ["odd", "labels", "in_set", "7", "2", "1"]
    ]


def test_named_queries_are_listed_and_run_with_parameters(
    spark, run, small_data, tmp_path
):
    assert "epoch_shuffle" in dict(run("queries"))
    options = "--parameters", '{"epochs": 5}', "--save-report", tmp_path / "report"
    assert (
        len(run("query", "epoch_shuffle", small_data.path, *options))
        == MAX_PRINTED_ROWS
    )
    assert (
        spark.read.parquet(str(tmp_path / "report")).count()
        == 5 * small_data.sql("FROM training_examples").num_rows
    )
    with pytest.raises(LookupError, match="no query"):
        run("query", "read_table", small_data.path)


def test_trains_full_size_head_on_pretrained_encoder(run, tmp_path):
    landing, lake, warehouse, encoder = (
        tmp_path / name for name in ("drop", "lake", "warehouse", "encoder")
    )
    write_model_folder(encoder)
    landing.mkdir()
    records = "".join(
        f"{'x z' if index % 2 else 'a e'} {index},{index % 2}\n" for index in range(400)
    )
    (landing / "forum.csv").write_text("comment_text,labels\n" + records)
    run("ingest", landing, lake)
    run("load-staging", lake, encoder / "vocab.txt", warehouse)
    run("build", warehouse)
    ((*_, val_auc),) = run("train", warehouse, "forum", encoder, tmp_path / "models")
    assert float(val_auc) > 0.95
    assert run("features", lake, encoder, tmp_path / "features") == [["forum", "400"]]


def test_change_stream_commands_and_export_validation(run, small_data, tmp_path):
    inputs = [
        f"{small_data.path}/{name}.parquet"
        for name in ("change_events", "wordpiece_vocab")
    ]
    exports = tmp_path / "exports"
    counts = run(
        "stream-changes",
        *inputs,
        tmp_path / "target",
        tmp_path / "progress",
        "--export-folder",
        exports,
    )
    staged_count = small_data.sql(changes_sql.STAGING_TABLE_WITHOUT_IDS).num_rows
    assert sum(int(count) for _, count in counts) == staged_count
    (tmp_path / "lake").mkdir()
    sql_args = (
        tmp_path / "lake",
        tmp_path / "warehouse",
        "SELECT count(*) FROM staging.streaming",
    )
    assert run("sql", *sql_args, "--stream-folder", tmp_path / "target") == [
        [str(staged_count)]
    ]
    has_failures = not all(
        rule["success"]
        for rule in small_data.records(changes_sql.CHANGE_STREAM_VALIDATION)
    )
    results = run(
        "validate-files",
        exports,
        tmp_path / "suite.json",
        tmp_path / "results",
        status=int(has_failures),
    )
    assert [(row[0], int(row[3])) for row in results] == [
        ("streaming.csv", staged_count)
    ] * 9

    production_counts = run(
        "stream-production",
        *inputs,
        tmp_path / "production",
        tmp_path / "production progress",
    )
    assert production_counts == [row for row in counts if row[0] in ("0", "1")]
    replica_counts = run(
        "stream-replica", inputs[0], tmp_path / "replica", tmp_path / "replica progress"
    )
    assert (
        sum(int(count) for _, count in replica_counts)
        == small_data.sql(changes_sql.CHANGE_STREAM_KEYED_UPSERT).num_rows
    )


def test_follow_lake_and_inspection_commands(spark, run, small_data, tmp_path):
    table = DeltaFolder(tmp_path / "lake" / "forum")
    table.commit(0, table.data("a.parquet", ("bal", 1)))
    assert run("inspect", tmp_path / "lake", "--version", 0)[0][:3] == [
        "forum",
        "v0",
        "0",
    ]
    vocabulary = f"{small_data.path}/wordpiece_vocab.parquet"
    run(
        "follow-lake",
        tmp_path / "lake",
        vocabulary,
        tmp_path / "target",
        tmp_path / "progress",
    )
    assert spark.read.parquet(f"{tmp_path}/target/staging/*").count() == 1

    table.commit(1, {"remove": {"path": "a.parquet"}})
    assert [row[-2:] for row in run("history", tmp_path / "lake", "forum")] == [
        ["1", "100"],
        ["0", "0"],
    ]
    assert run(
        "snapshot",
        tmp_path / "lake",
        "forum",
        "--version",
        0,
        "--columns",
        "comment_text",
    ) == [["bal"]]
    assert run("diff", tmp_path / "lake", 0) == [
        ["forum", "bal", "1", "1", "0", "removed"]
    ]
    assert run("stale-files", tmp_path / "lake") == [
        ["forum", "a.parquet", "removed", "1", "1", "1"]
    ]


def test_loads_alert_rules_from_file(run, small_data, tmp_path):
    annotations = {"summary": "", "description": ""}
    memory_signal = {
        "part": {"metric": "node_memory_MemAvailable_bytes"},
        "whole": {"metric": "node_memory_MemTotal_bytes"},
    }
    cpu_signal = {
        "idle": {"metric": "node_cpu_seconds_total", "equal": {"cpu_mode": "idle"}},
        "window": 120,
    }
    rules = [
        {
            "name": "NodeOutOfMemory",
            "signal": memory_signal,
            "below": 5,
            "hold": 60,
            **annotations,
        },
        {
            "name": "HighCPULoad",
            "signal": cpu_signal,
            "above": 50,
            "hold": 120,
            **annotations,
        },
    ]
    (tmp_path / "rules.json").write_text(json.dumps({"rules": rules}))
    paths = (
        f"{small_data.path}/metric_samples.parquet",
        tmp_path / "target",
        tmp_path / "progress",
    )
    counts = run(
        "stream-alerts", *paths, "--rules", tmp_path / "rules.json", "--finish"
    )
    expected = small_data.records(
        f"""SELECT alert, alert_state, count(*)::VARCHAR FROM ({metrics_sql.STREAM_ALERT_RULES})
            WHERE alert <> 'DiskSpaceLow' GROUP BY ALL ORDER BY ALL"""
    )
    assert counts == [list(row.values()) for row in expected]
