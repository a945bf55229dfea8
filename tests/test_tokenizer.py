"""Test WordPiece tokenization against known cases and a character-by-character reference implementation."""

import json
import re
import string
import unicodedata

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, rpad, size

from commentmill.functions.arrays import (
    BRACE_FORMAT,
    JSON_FORMAT,
    to_brace_text,
    to_json_text,
)
from commentmill.functions.wordpiece import SPECIAL_TOKENS, WordPiece
from commentmill.operators.tokens import (
    tokenize,
    tokenize_as_text,
    compute_truncation_stats,
    with_array_text,
)
from commentmill.runtime.session import session_settings
from commentmill.runtime.sizing import create_local_df
from commentmill.sources.vocabulary import load_tokenizer
from tests.support import SMALL_VOCABULARY, assert_rows, get_physical_plan

EXPECTED_TOKEN_IDS = {
    None: [],
    "": [],
    " \t\n ": [],
    "The unaffable!": [208, 209, 210, 211, 176],
    "É": [108],
    "aß": [100],
    "中文": [100, 100],
    "a[SEP]b": [104, 102, 105],
    "a\nb": [104, 105],
    "a\0b": [104, 141],
    "a" * 100: [104] + [140] * 99,
    "a" * 101: [100],
    "a " * 600: [104] * 510,
}


def make_comments_df(spark, texts):
    return create_local_df(spark, enumerate(texts), "place int, comment_text string")


def collect_input_ids(spark, tokenizer, texts):
    return [
        row.input_ids
        for row in sorted(tokenize(make_comments_df(spark, texts), tokenizer).collect())
    ]


def reference_encode_word(word):
    token_ids, start = [], 0
    while start < len(word) <= 100:
        prefix = "##" if start else ""
        end = next(
            (
                end
                for end in range(len(word), start, -1)
                if prefix + word[start:end] in SMALL_VOCABULARY
            ),
            None,
        )
        if end is None:
            break
        token_ids.append(SMALL_VOCABULARY[prefix + word[start:end]])
        start = end
    return token_ids if start == len(word) else [100]


def reference_encode_text(text):
    token_ids = []
    for segment in re.split(f"({'|'.join(map(re.escape, SPECIAL_TOKENS))})", text):
        if segment in SPECIAL_TOKENS:
            token_ids.append(SMALL_VOCABULARY[segment])
            continue
        normalized = ""
        for character in unicodedata.normalize("NFD", segment):
            category = unicodedata.category(character)
            if (
                character in string.punctuation
                or category[0] == "P"
                or "\u4e00" <= character <= "\u9fff"
            ):
                normalized += f" {character} "
            elif character in "\t\n\r" or (
                category not in ("Cc", "Cf", "Co", "Mn") and character != "\ufffd"
            ):
                normalized += character.lower()
        token_ids += [
            token_id
            for word in normalized.split()
            for token_id in reference_encode_word(word)
        ]
    return token_ids


def test_known_texts_produce_expected_token_ids(spark, tokenizer):
    assert collect_input_ids(spark, tokenizer, EXPECTED_TOKEN_IDS) == [
        [101, *token_ids, 102] for token_ids in EXPECTED_TOKEN_IDS.values()
    ]


INVISIBLE_CHARS = " \t\n\r\v\0\x85\xa0\u2028\u200b\u0301\ufffd\ue000"
FRAGMENTS = [
    *INVISIBLE_CHARS,
    *"aZ9ÉßİΣ中—$#[]😀",
    "the",
    "unaff",
    "ing",
    "[SEP]",
    "[sep]",
]


@settings(max_examples=5)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=100
    )
)
def test_edge_case_texts_match_reference_implementation(spark, tokenizer, texts):
    assert collect_input_ids(spark, tokenizer, texts) == [
        [101, *reference_encode_text(text), 102] for text in texts
    ]


def test_word_cache_does_not_change_results_across_batches(spark, tokenizer):
    texts = [f"w{i % 7} the\nw{i}x" for i in range(200)]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert collect_input_ids(spark, tokenizer, texts) == [
            [101, *reference_encode_text(text), 102] for text in texts
        ]


def test_retained_combining_marks_are_in_canonical_order(spark):
    first_mark = "\U0001d165"
    second_mark = "\U0001d16d"
    tokenizer_with_marks = WordPiece(
        spark, SMALL_VOCABULARY | {f"##{first_mark}": 300, f"##{second_mark}": 301}
    )
    assert (
        collect_input_ids(
            spark,
            tokenizer_with_marks,
            [f"a{first_mark}{second_mark}", f"a{second_mark}{first_mark}"],
        )
        == [[101, 104, 300, 301, 102]] * 2
    )


def test_sql_function_returns_both_arrays_as_json_text(spark, tokenizer):
    tokenizer.register("small_tokenize")
    result_df = spark.sql(
        "SELECT place, small_tokenize(comment_text) FROM {rows}",
        rows=make_comments_df(spark, EXPECTED_TOKEN_IDS),
    )
    expected = [
        ([101, *token_ids, 102], [1] * (len(token_ids) + 2))
        for token_ids in EXPECTED_TOKEN_IDS.values()
    ]
    assert [tuple(row[1]) for row in sorted(result_df.collect())] == [
        tuple(map(json.dumps, pair)) for pair in expected
    ]


def test_truncation_stats_count_tokens_beyond_max_length(spark, tokenizer):
    df = make_comments_df(spark, [None, "a " * 510, "a " * 600 + "ß"])
    assert_rows(
        compute_truncation_stats(df, tokenizer, []), [(3, 1, 1, 1111, 91, 1, 601)]
    )


def test_filter_on_input_ids_does_not_reevaluate_udf(spark, tokenizer):
    filtered_df = tokenize(make_comments_df(spark, ["a b"]), tokenizer).filter(
        size("input_ids") > 2
    )
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    ("form", "write"), [(BRACE_FORMAT, to_brace_text), (JSON_FORMAT, to_json_text)]
)
def test_tokenize_as_text_matches_serialized_arrays_with_single_udf_call(
    spark, tokenizer, form, write
):
    df = make_comments_df(spark, EXPECTED_TOKEN_IDS)
    staged_df = tokenize_as_text(df, tokenizer, form).filter(
        "input_ids <> attention_mask"
    )
    assert get_physical_plan(staged_df).count("tokenize(") == 1
    assert_rows(staged_df, with_array_text(tokenize(df, tokenizer), write))


def test_loads_txt_and_json_vocabulary_files(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text(
        "".join(f"{token}\n" for token in SMALL_VOCABULARY)
    )
    (tmp_path / "tokenizer.json").write_text(
        json.dumps({"model": {"vocab": SMALL_VOCABULARY}})
    )
    for file_name in ("vocab.txt", "tokenizer.json"):
        loaded_tokenizer = load_tokenizer(
            spark, str(tmp_path / file_name), max_length=4
        )
        assert collect_input_ids(spark, loaded_tokenizer, ["The unaffable!"]) == [
            [101, 208, 209, 102]
        ]


def test_rejects_vocabulary_missing_special_tokens(spark):
    with pytest.raises(ValueError, match=r"lacks \[CLS\], \[SEP\]"):
        WordPiece(spark, {"[UNK]": 0, "a": 1})


def test_whitespace_does_not_count_towards_max_length(spark, tokenizer):
    texts = ["\t " * 700 + "a " * 600, "b " * 600, " " * 600 + "b"]
    assert collect_input_ids(spark, tokenizer, texts) == [
        [101, *[104] * 510, 102],
        [101, *[105] * 510, 102],
        [101, 105, 102],
    ]


def test_tokenizing_large_batch_uses_less_memory_than_input(tokenizer):
    texts = pa.array(["The unaffable! " * 1000, None] * 3000)
    baseline_bytes = pa.total_allocated_bytes()
    n_rows = 0
    for tokens in tokenizer.text_function(BRACE_FORMAT).func(iter([texts])):
        assert pa.total_allocated_bytes() - baseline_bytes < texts.nbytes
        n_rows += len(tokens)
    assert n_rows == len(texts)


def test_sql_function_preserves_row_alignment_across_batch_slices(spark, tokenizer):
    texts = ["a " * (i % 7) + " " * 10_000 for i in range(500)]
    assert (
        len(list(tokenizer.text_function(JSON_FORMAT).func(iter([pa.array(texts)]))))
        > 1
    )
    tokenizer.register("sliced")
    result_df = (
        make_comments_df(spark, texts)
        .coalesce(1)
        .selectExpr("place", "sliced(comment_text).input_ids")
    )
    assert_rows(
        result_df, [(i, json.dumps([101, *[104] * (i % 7), 102])) for i in range(500)]
    )


def test_task_memory_stays_bounded_with_many_distinct_long_words(tokenizer):
    batches = (
        pa.array([f"{batch}x{row}" + "a" * 10_000 for row in range(100)])
        for batch in range(30)
    )
    allocated_bytes = [
        pa.total_allocated_bytes()
        for _ in tokenizer.text_function(JSON_FORMAT).func(batches)
    ]
    assert allocated_bytes[-1] - allocated_bytes[14] < 1 << 20


def test_tokenizer_limits_arrow_batch_size(spark):
    session = spark.newSession()
    WordPiece(session, SMALL_VOCABULARY)
    batch_bytes_udf = arrow_udf(
        lambda texts: pa.array([texts.nbytes] * len(texts)), "long"
    )
    texts_df = session.range(2000, numPartitions=1).select(
        rpad(col("id").cast("string"), 10_000, " a").alias("text")
    )
    assert texts_df.agg(F.max(batch_bytes_udf("text"))).first()[0] < 5 << 20
