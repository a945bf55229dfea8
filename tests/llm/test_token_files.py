"""Tests for the BPE encoder against the tokenizers library, and for lossless range coder and token file round trips."""

import os
import struct
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import xxhash64
from tokenizers import Tokenizer

from commentmill.llm import range_coder
from commentmill.llm.byte_pairs import BytePairEncoder
from commentmill.llm.queries import range_coded_tokens
from commentmill.llm.range_coder import (
    BLOCK_IDS,
    CorruptDataError,
    decode_blocks,
    encode_blocks,
)
from commentmill.llm.token_files import (
    TOKENIZER_FILE,
    read_token_files,
    verify_token_files,
    write_token_files,
)
from tests.llm.texts import documents, generate_text
from tests.support import assert_rows, with_failing_tasks

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
FRAGMENTS = [*"ab'.,1 \n\t\r\x1c\x85     　é漢😀", "  ", "'ll", " the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(str(TOKENIZER_DIR / TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def forgetful_encoder():
    return BytePairEncoder(
        (TOKENIZER_DIR / TOKENIZER_FILE).read_text(), cached_pieces=40
    )


def expected_token_rows(rows, tokenize):
    start = 0
    for doc_id, text in rows:
        ids = [*tokenize(text), 2]
        yield doc_id, start, len(ids), ids
        start += len(ids)


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join) | st.none(),
        min_size=1,
        max_size=8,
    )
)
def test_cached_encoding_matches_reference_tokenizer(
    forgetful_encoder, library_ids, texts
):
    ids, lengths = forgetful_encoder.encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])] == list(
        map(library_ids, texts)
    )


@given(st.lists(st.integers(0, 3) | st.integers(0, 200_000), max_size=100))
def test_range_coder_round_trips_arbitrary_ids(ids):
    assert decode_blocks(encode_blocks(np.array(ids, np.uint32))).tolist() == ids


def test_each_context_order_compresses_predictable_ids_and_blocks_decode_independently():
    rng = np.random.default_rng(0)
    all_pairs_sequence = [
        symbol
        for first in range(16)
        for second in range(first, 16)
        for symbol in (first, second)[first == second :]
    ]
    cases = [
        (rng.integers(256, size=BLOCK_IDS), 8.5),
        (np.minimum(rng.geometric(0.5, BLOCK_IDS), 255), 2.5),
        ((2 * rng.integers(128, size=(BLOCK_IDS // 2, 1)) + [0, 1]).ravel(), 5.5),
        (np.resize(all_pairs_sequence, BLOCK_IDS), 1.0),
        (np.append(np.zeros(BLOCK_IDS - 1, int), 50_000), 0.5),
        (rng.permutation(BLOCK_IDS), 13.5),
        (rng.integers(9, size=100), 8.0),
    ]
    encoded_blocks = encode_blocks(np.concatenate([ids for ids, _ in cases]))
    assert [
        8 * len(block) < max_bits_per_id * len(ids)
        for block, (ids, max_bits_per_id) in zip(encoded_blocks, cases)
    ] == [True] * 7
    np.testing.assert_equal(
        decode_blocks(encoded_blocks[::-1]),
        np.concatenate([ids for ids, _ in cases[::-1]]),
    )


def test_round_trip_when_block_count_exceeds_batch_size(monkeypatch):
    monkeypatch.setattr(range_coder, "MAX_BLOCKS_IN_STEP", 2)
    ids = np.random.default_rng(0).zipf(1.3, 2 * BLOCK_IDS + 9) % 50_000
    np.testing.assert_equal(decode_blocks(encode_blocks(ids)), ids)


def test_detects_corruption_in_any_byte_of_block():
    (block,) = encode_blocks(np.arange(50) % 7)
    # Simulate corruption by flipping one bit at each byte offset.
    flipped_blocks = [
        block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :]
        for offset in range(len(block))
    ]
    for corrupt_block in [*flipped_blocks, block[:-1], block[:3]]:
        with pytest.raises(CorruptDataError):
            decode_blocks([corrupt_block])


def test_sample_documents_round_trip_with_matching_checksums(
    spark, odd_data, library_ids
):
    rows = [
        tuple(row.values())
        for row in odd_data.records(
            "SELECT doc_id, text FROM documents ORDER BY doc_id"
        )
    ]
    token_rows = expected_token_rows(rows, library_ids)
    expected = [
        (*metadata, zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for *metadata, ids in token_rows
    ]
    assert_rows(range_coded_tokens(spark, odd_data.path), expected)


def test_edge_case_rows_round_trip_in_order_across_multiple_files(
    spark, odd_docs, library_ids, tmp_path
):
    token_dir = str(tmp_path / "token files")
    manifest = write_token_files(
        with_failing_tasks(odd_docs.drop("a.b")), token_dir, ids_per_file=1000
    ).collect()
    rows = (
        odd_docs.select("doc_id", "text").orderBy("doc_id", xxhash64("text")).collect()
    )
    assert_rows(
        read_token_files(spark, token_dir), list(expected_token_rows(rows, library_ids))
    )
    assert len(manifest) > 1
    assert sum(file.n_bytes for file in manifest) < sum(
        file.n_tokens for file in manifest
    )


def test_verification_ignores_orphan_file_and_raises_on_corrupt_file(spark, tmp_path):
    (file,) = write_token_files(
        documents(spark, [generate_text(0)]), str(tmp_path)
    ).collect()
    # Simulate an orphan file left by a failed task, then disk corruption.
    (tmp_path / "files" / "000000-00000-lost.tok").write_bytes(b"half")
    assert len(verify_token_files(spark, str(tmp_path)).collect()) == 1
    content = (tmp_path / "files" / file.name).read_bytes()
    (tmp_path / "files" / file.name).write_bytes(content[:17] + b"?" + content[18:])
    with pytest.raises(Exception, match="does not match its checksum"):
        verify_token_files(spark, str(tmp_path)).collect()


def test_handles_empty_input_and_rejects_unsupported_tokenizer(
    spark, no_docs, tmp_path
):
    assert (
        write_token_files(no_docs, str(tmp_path)).count()
        == read_token_files(spark, str(tmp_path)).count()
        == 0
    )
    with pytest.raises(ValueError, match="byte-level"):
        write_token_files(
            no_docs, str(tmp_path / "other"), str(TOKENIZER_DIR / "word_bpe_49k.json")
        )
