"""Edge-case tests for column expressions."""

import json
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from commentmill.functions import arrays
from commentmill.functions.grid import ceil_to, floor_to, integer_divide
from commentmill.functions.humanize import humanize
from commentmill.functions.identifiers import row_uuid
from commentmill.functions.json_text import is_json, parse_json_object
from commentmill.functions.scores import bce_loss, flag, is_finite, sigmoid
from commentmill.operators.quality import UUID_PATTERN
from commentmill.runtime.sizing import create_local_df

INF, NAN = float("inf"), float("nan")


def apply(spark, function, values, data_type="string"):
    df = create_local_df(spark, [(value,) for value in values], f"value {data_type}")
    return df.select(function(col("value"))).toArrow()[0].to_pylist()


def assert_cases(spark, function, cases, data_type="string"):
    assert dict(zip(cases, apply(spark, function, cases, data_type))) == cases


def test_parse_int_array_accepts_only_well_formed_int32_arrays(spark):
    valid = {
        "{101,102}": [101, 102],
        "[1, -2]": [1, -2],
        "{1,2]": [1, 2],
        "{}": [],
        " [ 1 ,\t2 ]\n": [1, 2],
    }
    boundary_cases = {
        "[-2147483648,2147483647]": [-(2**31), 2**31 - 1],
        "[-0]": [0],
        "[2147483648]": None,
    }
    # Synthetic, intentionally malformed arrays.
    invalid = [
        "",
        "7",
        "{1,2",
        "{1,}",
        "[,]",
        "[1 2]",
        "[01]",
        "[1.0]",
        "[1e2]",
        "[-]",
        "[1-2]",
        "[1,null]",
        '["1"]',
    ]
    invalid += ["[[1]]", "[1] x]", "[1][2]", "{١٢}", "[1]\v", None]
    masks = {
        "{1}": [1],
        "[1]": [1],
        "{1,1,1}": [1] * 3,
        "[1, 1, 1]": [1] * 3,
        "[1,1,1]": [1] * 3,
        "{1,11}": [1, 11],
    }
    expected = valid | boundary_cases | masks | dict.fromkeys(invalid)
    assert_cases(spark, arrays.parse_int_array, expected)
    assert_cases(
        spark,
        arrays.is_int_array,
        {text: parsed is not None for text, parsed in expected.items()},
    )


def test_is_plain_list_requires_all_checks_to_pass(spark):
    accepted = ["{0}", "{101,999999999}", "[1, 0]"]
    rejected = ["{}", "{01}", "{1,9999999999}", "{1]", " {1}", "{1}\n", "[1, ]", "{-1}"]
    assert_cases(
        spark,
        arrays.is_plain_list,
        dict.fromkeys(accepted, True) | dict.fromkeys(rejected, False),
    )


@settings(max_examples=5)
@given(st.lists(st.lists(st.integers(-(2**31), 2**31 - 1)), min_size=20))
def test_json_and_brace_formats_round_trip(spark, lists):
    assert apply(spark, arrays.to_json_text, lists, "array<int>") == [
        json.dumps(ids) for ids in lists
    ]
    for serialize in (arrays.to_json_text, arrays.to_brace_text):
        assert (
            apply(
                spark,
                lambda ids: arrays.parse_int_array(serialize(ids)),
                lists,
                "array<int>",
            )
            == lists
        )


def test_long_array_is_parsed_without_truncation(spark):
    assert apply(spark, arrays.parse_int_array, [json.dumps(list(range(200_000)))]) == [
        list(range(200_000))
    ]


def test_text_helpers(spark):
    assert apply(spark, arrays.to_brace_text, [[101, 102], [], None], "array<int>") == [
        "{101,102}",
        "{}",
        None,
    ]
    assert_cases(
        spark,
        arrays.braces_to_brackets,
        {"{{1},{2}}": "[[1],[2]]", " {1}": " [1]", None: None},
    )
    assert_cases(
        spark,
        lambda text: arrays.braces_to_brackets(text, True),
        {"{1}": "[1]", " {1}": " {1}", "{1]": "{1]"},
    )
    assert_cases(
        spark,
        arrays.is_bracketed,
        {"{1]": True, "[]": True, " [1]": False, "[": False, None: False},
    )
    assert_cases(spark, arrays.element_count, {"{1,2,3}": 3, "[7]": 1, None: None})


def test_pad_right_does_not_truncate(spark):
    padded = apply(
        spark,
        lambda ids: arrays.pad_right(ids, lit(3)),
        [[1], [1, 2, 3, 4], []],
        "array<int>",
    )
    assert padded == [[1, 0, 0], [1, 2, 3, 4], [0, 0, 0]]


def is_strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return False
    return True


JSON_FRAGMENTS = [
    *'[]{},:" \t\n-0.e\\',
    "1",
    '"a"',
    "null",
    "true",
    "NaN",
    "'a'",
    "[1]",
    '{"a":1}',
]


@settings(max_examples=10)
@given(
    st.lists(
        st.lists(st.sampled_from(JSON_FRAGMENTS), max_size=6).map("".join), min_size=200
    )
)
def test_is_json_matches_strict_parser(spark, texts):
    texts += [
        '{"a":1,"a":2}',
        "[1] x]",
        "[1],[2]",
        '1,"2"]',
        "[1]]",
        '"a\tb"',
        "[/**/1]",
        "1e999",
    ]
    assert_cases(spark, is_json, {text: is_strict_json(text) for text in texts})


@settings(max_examples=5)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 45), st.integers(0, 3), st.sampled_from(JSON_FRAGMENTS)
        ),
        min_size=300,
    )
)
def test_parse_json_object_distinguishes_malformed_json_from_non_objects(spark, edits):
    # Apply random mutations to a valid JSON document.
    valid_json = '{"skip":[1,{"a":"b"}],"a":{"n":12},"t":"xy"}'
    texts = {
        valid_json[:offset] + fragment + valid_json[offset + delete_count :]
        for offset, delete_count, fragment in edits
    }
    texts |= {
        valid_json,
        "7",
        "null",
        f"[{valid_json}]",
        '{}],"items":[{},{}',
        '{"a":5,"t":"xy"}',
        '{"a":{"n":1,},"t":"xy"}',
    }
    for text, parsed in zip(
        texts,
        apply(
            spark,
            lambda text: parse_json_object(text, "a struct<n int>, t string"),
            texts,
        ),
    ):
        assert parsed["is_json"] == is_strict_json(text), text
        if parsed["is_json"]:
            document = json.loads(text)
            assert (parsed["value"] is None) == (not isinstance(document, dict)), text
            assert parsed["value"] is None or parsed["value"]["t"] == document.get(
                "t"
            ), text


def test_json_array_problem_reports_first_failed_check(spark):
    cases = {
        None: "missing",
        "": "bad_json",
        "[1,]": "bad_json",
        "7": "not_array",
        "null": "not_array",
    }
    cases |= {"[0, 10]": "none", "[01]": "bad_json", "[1,02]": "bad_json"}
    cases |= {
        '"[1]"': "not_array",
        " [ \n] ": "empty",
        '["a"]': "none",
        " [[]]": "none",
        "[null]": "none",
    }
    assert_cases(spark, arrays.json_array_problem, cases)


def test_keyed_uuids_are_deterministic_and_unique(spark):
    keys = create_local_df(
        spark,
        [("1", "23"), ("12", "3"), ("1", None), ("1", ""), (None, "1")],
        "a string, b string",
    )
    ids = [row[0] for row in keys.select(row_uuid(col("a"), col("b"))).collect()]
    assert ids == [
        row[0] for row in keys.select(row_uuid(col("a"), col("b"))).collect()
    ]
    ids += [row[0] for row in keys.select(row_uuid()).collect()]
    assert len(set(ids)) == 10
    assert all(re.fullmatch(UUID_PATTERN, value) for value in ids)


def test_humanize(spark):
    cases = {
        0.0: "0",
        3.0: "3",
        4.5: "4.5",
        62.3456: "62.35",
        99.996: "100",
        100.0: "100",
        0.5: "500m",
    }
    cases |= {
        1234567.0: "1.235M",
        -1500.0: "-1.5k",
        999.96: "1000",
        1000.0: "1k",
        1.005e-7: "100.5n",
        10.05: "10.05",
    }
    cases |= {2e24: "2Y", 3e-24: "3y", 1.5e30: "1.5e+06Y", None: None}
    assert_cases(spark, humanize, cases, "double")
    assert apply(spark, humanize, [-0.0], "double") == ["0"]


def test_humanize_rounds_near_ties_like_printf(spark):
    near_ties = [
        digits / scale
        for digits in range(10_005, 99_990, 70)
        for scale in (100, 1000, 10_000)
    ]
    assert_cases(
        spark, humanize, {number: f"{number:.4g}" for number in near_ties}, "double"
    )


def test_score_functions_handle_extreme_logits(spark):
    assert apply(
        spark, sigmoid, [0.0, 1e308, -1e308, INF, -INF, NAN, None], "double"
    ) == [0.5, 1, 0, 1, 0, None, None]
    assert apply(spark, is_finite, [0.0, INF, -INF, NAN, None], "double") == [
        True,
        False,
        False,
        False,
        None,
    ]
    losses = apply(
        spark, lambda logit: bce_loss(logit, lit(1)), [1000.0, -1000.0, 0.0], "double"
    )
    assert losses == pytest.approx([0, 1000, math.log(2)])


def test_score_equal_to_threshold_is_not_flagged(spark):
    assert_cases(spark, flag, {0.45: 0, 0.4500001: 1, None: None}, "double")


def test_grid_arithmetic_is_exact_for_negative_and_large_values(spark):
    assert_cases(
        spark, lambda value: floor_to(value, 15), {-1: -15, 0: 0, 29: 15}, "bigint"
    )
    assert_cases(
        spark, lambda value: ceil_to(value, 15), {-16: -15, 0: 0, 1: 15}, "bigint"
    )
    assert_cases(
        spark, lambda value: integer_divide(value, 2), {2**62 + 3: 2**61 + 1}, "bigint"
    )
