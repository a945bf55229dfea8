"""End-to-end pipeline tests from raw documents to token files, with each stage reading the previous stage's output."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import length

import corpus_pipeline
from commentmill.llm.queries import read_corpus_table
from commentmill.llm.token_files import read_token_files
from commentmill.runtime.session import session_settings
from commentmill.runtime.sizing import create_local_df
from commentmill.runtime.storage import materialize_to_parquet
from tests.llm.texts import documents, generate_text, reference_words


def results_by_stage(spark, input_dir, output_dir):
    docs = read_corpus_table(spark, input_dir, "documents")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_dtypes = docs.dtypes
        docs = materialize_to_parquet(
            stage(spark, docs, input_dir), str(output_dir / name)
        )
        assert docs.dtypes == input_dtypes or name == "token_output"
        results[name] = docs.collect()
    return results


def ids(rows):
    return sorted((row.doc_id for row in rows), key=str)


def write_tables(docs, output_dir):
    docs.withColumn("n_chars", length("text").cast("long")).write.parquet(
        str(output_dir / "documents.parquet")
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [generate_text(7, 30)]}),
        output_dir / "benchmark.parquet",
    )
    return str(output_dir)


def test_each_stage_produces_expected_output_on_sample_documents(
    spark, odd_data, tmp_path
):
    language_filtered, deduplicated, decontaminated, mixed, encoded = results_by_stage(
        spark, odd_data.path, tmp_path
    ).values()
    rows_with_text = odd_data.records(
        "SELECT doc_id FROM documents WHERE text IS NOT NULL"
    )
    assert set(ids(language_filtered)) == {row["doc_id"] for row in rows_with_text}
    assert (
        0.85 * len(language_filtered)
        < len(deduplicated)
        == len({row.text for row in deduplicated})
        < len({row.text for row in language_filtered})
    )

    items = [row["text"] for row in odd_data.records("FROM benchmark")]
    assert (
        ids(decontaminated)
        == ids(
            row for row in deduplicated if not any(item in row.text for item in items)
        )
        != ids(deduplicated)
    )

    text_by_id = {row.doc_id: row.text for row in decontaminated}
    assert all(
        row.text in text_by_id[row.doc_id] and row.n_chars == len(row.text)
        for row in mixed
    )
    n_words, n_mixed_words = (
        sum(len(reference_words(row.text)) for row in rows)
        for rows in (decontaminated, mixed)
    )
    assert abs(n_mixed_words - n_words) < 0.01 * n_words
    assert ids(encoded) == ids(mixed)
    assert max(row.start + row.n_tokens for row in encoded) == sum(
        row.n_tokens for row in encoded
    )


def test_all_stages_handle_edge_case_rows(spark, odd_docs, tmp_path):
    input_dir = write_tables(odd_docs, tmp_path)
    token_dir = str(tmp_path / "tokens")
    with session_settings(spark, {corpus_pipeline.TOKEN_FOLDER_SETTING: token_dir}):
        language_filtered, deduplicated, decontaminated, mixed, encoded = (
            results_by_stage(spark, input_dir, tmp_path).values()
        )
    assert ids(language_filtered) == [4, 5, 6, 7, 7, 8, 8, 2**63 - 1, None]
    assert ids(deduplicated) == [4, 6, 7, 8, 2**63 - 1]
    assert ids(decontaminated) == [4, 6, 8, 2**63 - 1]
    assert (
        ids(read_token_files(spark, token_dir).collect()) == ids(encoded) == ids(mixed)
    )


def test_language_filters_are_fitted_on_all_labelled_documents(spark):
    # Each synthetic text uses a unique character, so it is identified only if it was in the training set.
    rows = [(doc_id, chr(0x4E00 + doc_id) * 3, "zh") for doc_id in range(15_000)]
    docs = create_local_df(spark, rows, "doc_id long, text string, lang string")
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == len(rows)


def test_decontamination_fits_latent_space_on_all_passages(
    spark, fitted_passages, tmp_path
):
    clean_text = f"{reference_words(generate_text(7, 30))[0]} {'other ' * 15}" * 101
    docs = documents(spark, [clean_text] * 300 + [generate_text(7, 30)])
    decontaminated_df = corpus_pipeline.remove_benchmark_leaks(
        spark, docs, write_tables(docs, tmp_path)
    )
    assert fitted_passages == [300 * 100 + 2]
    assert sorted(
        row.doc_id for row in decontaminated_df.select("doc_id").collect()
    ) == list(range(300))


def test_empty_corpus_returns_empty_result(spark, no_docs, tmp_path):
    result = corpus_pipeline.run(spark, write_tables(no_docs, tmp_path))
    assert (result.columns, result.count()) == (
        ["doc_id", "start", "n_tokens", "ids_crc32"],
        0,
    )
