"""Quality suites and the validation jobs. The broken ids and arrays here are made up for the tests."""

import pytest
from pyspark.sql.functions import col, inline

from commentmill import schemas
from commentmill.jobs.validation import (
    quarantine_failing_rows,
    validate_folder,
    validate_tables,
)
from commentmill.operators.profiling import compute_column_statistics, preview
from commentmill.operators.quality import (
    Rule,
    Suite,
    get_top_unexpected_values,
    find_duplicate_keys,
    build_staging_suite,
    validate,
)
from commentmill.runtime.sizing import create_local_df
from commentmill.sources.records import load_suite, save_suite
from tests.support import assert_rows, get_physical_plan

make_uuid = "0a1b2c3d-0000-4000-8000-00000000000{}".format
RECORDS = [
    (make_uuid(1), 1, "[101, 102]", "[1, 1]"),
    (make_uuid(2), 0, " [ 101 ,\t102 ] ", "[1, 0]"),
    (make_uuid(2), 2, "{101,102}", "[1, 2]"),
    (make_uuid(3) + "\n", None, "[]", None),
    (make_uuid(1).upper(), 1, "[-1]", "[10]"),
    (None, 1, None, "[1]"),
    (None, 1, "[1]", "[1]"),
]


@pytest.fixture
def records(spark):
    return create_local_df(spark, RECORDS, schemas.STREAM_STAGED)


def test_validate_evaluates_all_rules_despite_failures(records):
    assert_rows(
        validate(records, build_staging_suite(records.columns)).drop(
            "element_count", "unexpected_percent", "success"
        ),
        [
            ("id", "not_null", 0, 2),
            ("id", "unique", 2, 2),
            ("id", "pattern", 2, 2),
            ("labels", "not_null", 0, 1),
            ("labels", "in_set", 1, 1),
            ("input_ids", "not_null", 0, 1),
            ("input_ids", "pattern", 1, 3),
            ("attention_mask", "not_null", 0, 1),
            ("attention_mask", "pattern", 1, 2),
        ],
    )


@pytest.mark.parametrize(("mostly", "success"), [(0.07, True), (0.071, False)])
def test_rule_respects_mostly_threshold(spark, mostly, success):
    df = spark.range(100).select(col("id").cast("string"))
    suite = Suite("digits", (Rule("id", "pattern", pattern="[0-5]|6", mostly=mostly),))
    assert_rows(validate(df, suite), [("id", "pattern", 100, 0, 93, 93.0, success)])


def test_rules_pass_on_empty_input(records):
    results_df = validate(records.limit(0), build_staging_suite(records.columns))
    assert_rows(
        results_df.drop("column_name", "rule_name"), [(0, 0, 0, None, True)] * 9
    )


def test_long_arrays_are_fully_validated(spark, tmp_path):
    array_prefix = "{" + "1," * 100_000
    df = create_local_df(
        spark,
        [("t", 1, array_prefix + "1}", array_prefix + "2}")],
        f"table_name string, {schemas.STAGED}",
    )
    failed_df = validate_tables(df, str(tmp_path)).filter("NOT success")
    assert_rows(
        failed_df.select("column_name", "rule_name"), [("attention_mask", "pattern")]
    )


def test_invalid_suites_and_rules_raise_on_construction():
    with pytest.raises(ValueError, match="no rules"):
        Suite("empty", ())
    with pytest.raises(ValueError, match="two rules"):
        Suite("twice", (Rule("id", "unique"), Rule("id", "unique", mostly=0.5)))
    with pytest.raises(ValueError, match="take a pattern"):
        Rule("id", "pattern")
    with pytest.raises(ValueError, match="unknown kind"):
        Rule("id", "sorted")


def test_validate_folder_checks_each_matching_file_and_appends_results(
    spark, records, tmp_path
):
    suite = build_staging_suite(["id"])
    suite_path = str(tmp_path / "suite.json")
    results_path = str(tmp_path / "results")
    save_suite(spark, suite, suite_path)
    assert load_suite(spark, suite_path) == suite

    line = f'{make_uuid(1)},1,"[101, 102]","[1, 1]"\n'
    files = {
        "one/streaming.csv": line,
        "two 2/streaming.csv": line * 2,
        "one/streaming.csv.tmp": "?",
    }
    for path, lines in files.items():
        (tmp_path / "exports" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "exports" / path).write_text(
            "id,labels,input_ids,attention_mask\n" + lines
        )
    report_df = validate_folder(
        spark, str(tmp_path / "exports"), suite_path, results_path
    )
    assert_rows(
        report_df.filter("NOT success"),
        [("two 2/streaming.csv", "id", "unique", 2, 0, 2, 100.0, False)],
    )

    records.coalesce(1).write.parquet(str(tmp_path / "columnar"))
    validate_folder(
        spark,
        str(tmp_path / "columnar"),
        suite_path,
        results_path,
        r".*\.parquet",
        "parquet",
    )
    assert_rows(
        spark.read.parquet(results_path).groupBy("report_id").count().select("count"),
        [(18,), (9,)],
    )


def test_quarantine_routes_each_row_to_exactly_one_output(records, tmp_path):
    valid_df, quarantined_df = quarantine_failing_rows(
        records, build_staging_suite(records.columns), str(tmp_path / "out")
    )
    assert_rows(valid_df, RECORDS[:1])
    assert_rows(quarantined_df.drop("broken_rules"), RECORDS[1:])
    assert_rows(
        quarantined_df.filter("labels = 0").select(inline("broken_rules")),
        [("id", "unique", make_uuid(2))],
    )


def test_top_unexpected_values_are_limited_before_shuffle(spark):
    df = create_local_df(
        spark,
        [(value,) for value in ["x"] * 3 + ["z", "y", "1", "1", "2", None, None]],
        "id string",
    )
    suite = Suite(
        "ids",
        (
            Rule("id", "not_null"),
            Rule("id", "unique"),
            Rule("id", "pattern", pattern=r"\d"),
        ),
    )
    unexpected_df = get_top_unexpected_values(df, suite, top=2).drop("column_name")
    mismatches = [("pattern", "x", 3, 1), ("pattern", "y", 1, 2)]
    duplicates = [("unique", "x", 3, 1), ("unique", "1", 2, 2)]
    assert_rows(unexpected_df, [("not_null", None, 2, 1), *mismatches, *duplicates])
    assert "row_number(), 2, Partial" in get_physical_plan(unexpected_df)


def test_find_duplicate_keys_distinguishes_exact_duplicates_from_conflicts(spark):
    rows = [("same", "f", None, "x"), ("same", "g", None, "x")]
    rows += [("differs", "f", None, "x"), ("differs", "f", "x", None)]
    rows += [("once", "f", "", ""), (None, "f", "", ""), (None, "f", "", "")]
    df = create_local_df(spark, rows, "id string, file string, a string, b string")
    assert_rows(
        find_duplicate_keys(df, "id", "file", ["a", "b"]),
        [("same", 2, 2, 1), ("differs", 2, 1, 2)],
    )


def test_preview_and_statistics(records):
    assert [row.labels for row in preview(records, "labels", 3).collect()] == [
        None,
        0,
        1,
    ]
    assert_rows(
        compute_column_statistics(records, ["labels", "id"]),
        [("labels", 7, 1, 0, 2, 3), ("id", 7, 2, 36, 37, 4)],
    )
