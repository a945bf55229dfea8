"""Text slicing, tokenization and hashing."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from commentmill.llm.corpus import (
    describe_texts,
    deduplicate_by_id,
    compute_slice_bounds,
    use_small_batches,
)
from commentmill.llm.words import KeyIndex, Words
from tests.llm.texts import TEXT_BY_ID, reference_words
from tests.support import assert_rows

TEXTS = st.lists(
    st.none() | st.text("ab \t\n\x0b\x00é 😀", max_size=60) | st.text("a", max_size=50),
    min_size=1,
)


def decode_words(words):
    return [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]


@given(TEXTS)
def test_hash_keys_are_equal_only_for_equal_words(texts):
    words = Words.between_spaces(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [word for text in texts for word in reference_words(text)]
    assert decode_words(words) == expected
    assert list(words.counts) == [len(reference_words(text)) for text in texts]
    assert (
        len(set(zip(expected, words.keys())))
        == len(set(expected))
        == len(set(words.keys()))
    )


def test_splits_words_on_unicode_punctuation():
    words = Words.without_punctuation(pa.array(["«Été», it’s—A1 €5"]))
    assert decode_words(words) == ["été", "it", "s", "a1", "€5"]


def test_key_index_handles_hash_collisions():
    keys = (np.arange(300, dtype=np.uint64) << 32) | 0xFFFF
    index = KeyIndex(200)
    index.add(keys[:150])
    index.add(keys[150:200])
    assert list(index.find(keys)) == [*range(200), *[-1] * 100]


def test_slices_cover_all_texts_and_split_after_oversized_text():
    texts = pa.array(["a" * 300, None, "b" * 5000, "", "c"])
    assert compute_slice_bounds(texts, 1000) == [slice(0, 3), slice(3, 5)]


def test_deduplicate_by_id_keeps_max_text_and_all_columns(odd_docs):
    deduplicated_df = deduplicate_by_id(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert_rows(deduplicated_df.select("doc_id", "text"), list(TEXT_BY_ID.items()))


def test_invalid_utf8_reaches_python_as_replacement_characters(spark):
    docs_df = spark.range(1).select(
        col("id").alias("doc_id"), expr("string(X'61FF62') AS text")
    )
    assert_rows(
        describe_texts(docs_df, lambda texts: [texts.to_pylist()], "seen string"),
        [(0, "a�b")],
    )


def test_arrow_batch_size_is_reduced_unless_already_configured(spark):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    default_session = spark.newSession()
    configured_session = spark.newSession()
    configured_session.conf.set(conf_key, "9m")
    for session, expected_size in ((default_session, "4m"), (configured_session, "9m")):
        use_small_batches(session)
        assert session.conf.get(conf_key) == expected_size
