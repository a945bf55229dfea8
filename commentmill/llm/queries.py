"""Named queries that apply each corpus operator to the tables in a directory and return one row per document."""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    col,
    crc32,
    lit,
    size,
)

from commentmill.llm.class_model import fit_class_model, score_texts
from commentmill.llm.corpus import use_small_batches
from commentmill.llm.decontamination import flag_contaminated
from commentmill.llm.language import fit_language_filters, identify_languages
from commentmill.llm.licenses import scan_licenses
from commentmill.llm.mixing import mix_sources, source_names
from commentmill.llm.near_duplicates import SimilaritySettings, near_duplicate_groups
from commentmill.llm.quality import judge_within_corpus
from commentmill.llm.sharding import shard_documents
from commentmill.llm.token_files import verify_token_files, write_token_files
from commentmill.llm.toxicity import fit_toxicity, score_toxicity
from commentmill.runtime.sizing import repartition_if_needed
from commentmill.runtime.storage import new_temp_path
from commentmill.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Configure the session for text data and read all columns of ``documents``, ``labels`` or ``benchmark``."""
    use_small_batches(spark)
    return spark.read.parquet(table_path(data_dir, name))


def rotating_weights(docs: DataFrame) -> dict[str | None, float]:
    """Assign the repeating weights 1, 2, 3 to the sources in name order."""
    return dict(zip(source_names(docs), cycle([1, 2, 3])))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(read_corpus_table(spark, data_dir, "documents"))


def _is_held_out(n_folds: int, fold: int) -> Column:
    return (
        (crc32(col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics and compression ratios, and whether it passes the quality rules."""
    results = judge_within_corpus(_read_documents(spark, data_dir)).drop(
        "family", "chunk_ratios"
    )
    lead_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return results.select(*lead_cols, *results.drop(*lead_cols).columns)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents at 85% Jaccard similarity of three-word shingles, and flag the one to keep in each group."""
    return near_duplicate_groups(
        _read_documents(spark, data_dir),
        SimilaritySettings(shingle_words=3, min_percent=85),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's effective license, if any, and all licenses it mentions."""
    scanned = scan_licenses(_read_documents(spark, data_dir))
    licenses = array_join(array_sort(array_distinct("matches.license")), ",")
    return scanned.withColumns(
        {"n_matches": size("matches"), "licenses": licenses}
    ).drop("matches")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using filters fitted with 25% of the documents held out."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_held_out(4, 2)
    predictions = identify_languages(docs, fit_language_filters(docs.filter(~held_out)))
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of nearly equal byte size, co-locating identical texts.

    Changing the shard count requires a full reassignment, so ``grown_shard`` is always null.
    """
    assignments = shard_documents(
        read_corpus_table(spark, data_dir, "documents"), shards=8
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def range_coded_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's location, length and checksum."""
    output_dir = new_temp_path(spark, "tokens")
    write_token_files(read_corpus_table(spark, data_dir, "documents"), output_dir)
    return verify_token_files(spark, output_dir)


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under a class bigram model fitted with 20% of the documents held out."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_held_out(5, 1)
    model = fit_class_model(docs.filter(~held_out))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    scores = score_texts(docs, model)
    return scores.select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a verbatim or paraphrased ``benchmark`` item, and report the closest match."""
    return flag_contaminated(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon fitted with 20% of the labels held out."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_held_out(5, 0)
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out, "score", "predicted", "n_matches", "density"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix weighted by ``rotating_weights``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    usage = mix_sources(docs, rotating_weights(docs)).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")
