"""Cleaning, the gated build and the warehouse's tables. The broken arrays here are made up for the tests."""

from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException

from commentmill import schemas
from commentmill.jobs.datasets import export_training_set
from commentmill.jobs.production import build_production
from commentmill.operators.cleaning import (
    clean_rows,
    find_invalid_arrays,
    build_type_report,
)
from commentmill.plans import staging, staging_sql
from commentmill.runtime.sizing import create_local_df
from tests.support import assert_rows


def make_staged_df(spark, rows):
    return create_local_df(spark, rows, f"table_name string, {schemas.STAGED}")


def make_staged_df_with_input_ids(spark, texts):
    return make_staged_df(spark, [(str(text), 1, text, "{1}") for text in texts])


def test_cleaning_and_array_validation_apply_different_rules(spark):
    texts = [
        "{1,2}",
        "[1, 2]",
        "{}",
        None,
        " {1}",
        " [1]",
        "{1,2",
        "{1,2]",
        "7",
        "{-1}",
        '["a"]',
        "{1,}",
    ]
    staged_df = make_staged_df_with_input_ids(spark, texts)
    assert {row.table_name for row in clean_rows(staged_df).collect()} == {
        "{1,2}",
        "[1, 2]",
        "{}",
        "{1,2]",
        "{-1}",
    }
    errors = {
        row.table_name: row.ids_problem
        for row in find_invalid_arrays(staged_df).collect()
    }
    json_errors = dict.fromkeys([" {1}", "{1,2", "{1,2]", "{1,}"], "bad_json")
    assert errors == {"{}": "empty", "None": "missing", "7": "not_array", **json_errors}


def test_strict_cleaning_raises_only_on_invalid_bracketed_text(spark):
    loaded_at = datetime(2025, 1, 1, tzinfo=UTC)
    assert_rows(
        clean_rows(
            make_staged_df_with_input_ids(spark, ["{5}", " {1}", "7", None]),
            loaded_at,
            strict=True,
        ),
        [("{5}", 1, [5], [1], loaded_at)],
    )
    with pytest.raises(PySparkException, match="no integer array"):
        clean_rows(
            make_staged_df_with_input_ids(spark, ["{5}", '["a"]']), strict=True
        ).collect()


def test_cleaned_rows_match_sql_and_share_one_load_time(spark, data):
    cleaned_df = staging.clean_staging_rows(spark, data.path)
    assert_rows(
        cleaned_df.drop("loaded_at"), data.sql(staging_sql.CLEAN_ROWS_WITHOUT_LOAD_TIME)
    )
    (load_time,) = {row.loaded_at for row in cleaned_df.collect()}
    assert load_time is not None


def test_type_report_accepts_arbitrary_schema(spark):
    staged_df = make_staged_df(
        spark, [("t", 1, " [1] ", None), ("t", 300, "[1.5]", None)]
    )
    assert_rows(
        build_type_report(
            staged_df, "labels tinyint, input_ids array<int>, absent date"
        ),
        [
            ("labels", "tinyint", "bigint", False, 2, 1),
            ("input_ids", "array<int>", "string", False, 2, 1),
            ("absent", "date", None, False, 0, 0),
        ],
    )


def test_table_statistics_are_exact_except_for_distinct_estimate(spark, data):
    statistics = staging.production_table_statistics(spark, data.path)
    expected = data.sql(staging_sql.EXACT_TABLE_STATISTICS)
    assert_rows(statistics.drop("distinct_estimate"), expected.drop("distinct_values"))
    exact_counts = {
        row["column_name"]: row["distinct_values"] for row in expected.to_pylist()
    }
    estimates = {row.column_name: row.distinct_estimate for row in statistics.collect()}
    assert estimates == pytest.approx(exact_counts, rel=0.06)


def test_export_overwrites_previous_export_and_preserves_unrelated_files(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("keep")
    export_training_set(
        clean_rows(make_staged_df_with_input_ids(spark, ["{1}", "{2}"])), str(tmp_path)
    )
    assert_rows(
        export_training_set(
            clean_rows(make_staged_df_with_input_ids(spark, ["{3,4}"])), str(tmp_path)
        ),
        [("[3, 4]", "[1]", 1)],
    )
    assert (tmp_path / "notes.txt").read_text() == "keep"
