"""CLI commands for the corpus operators. Each reads Parquet, writes to a new folder, and returns a summary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from commentmill.llm.class_model import fit_class_model, score_texts
from commentmill.llm.corpus import deduplicate_by_id, use_small_batches
from commentmill.llm.decontamination import LeakSearchSettings, flag_contaminated
from commentmill.llm.language import fit_language_filters, identify_languages
from commentmill.llm.licenses import MIN_DICE, scan_licenses
from commentmill.llm.mixing import MixSettings, mix_sources
from commentmill.llm.near_duplicates import SimilaritySettings, near_duplicate_groups
from commentmill.llm.quality import CompressionBands, judge_quality, judge_within_corpus
from commentmill.llm.sharding import shard_documents
from commentmill.llm.token_files import END_ID, verify_token_files, write_token_files
from commentmill.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from commentmill.runtime.sizing import repartition_if_needed
from commentmill.runtime.storage import read_json, materialize_to_parquet


def quality(
    spark: SparkSession, documents: str, output_folder: str, bands: dict | None = None
) -> DataFrame:
    """Check document quality with word and compression metrics, against the corpus or a JSON object of --bands."""
    docs = _read_corpus(spark, documents)
    results = (
        judge_within_corpus(docs)
        if bands is None
        else judge_quality(docs, CompressionBands(**bands))
    )
    return (
        materialize_to_parquet(results, output_folder).groupBy("kept", "reason").count()
    )


def near_duplicates(
    spark: SparkSession, documents: str, output_folder: str, rule: dict | None = None
) -> DataFrame:
    """Group near-duplicate documents. --rule is a JSON object with shingle_words and min_percent."""
    groups = near_duplicate_groups(
        _read_corpus(spark, documents), SimilaritySettings(**(rule or {}))
    )
    return materialize_to_parquet(groups, output_folder).groupBy("kept").count()


def licenses(
    spark: SparkSession, documents: str, output_folder: str, min_dice: float = MIN_DICE
) -> DataFrame:
    """Detect the licenses referenced in each document."""
    scanned = scan_licenses(_read_corpus(spark, documents), min_dice=min_dice)
    return (
        materialize_to_parquet(scanned, output_folder)
        .groupBy("category", "license")
        .count()
    )


def languages(
    spark: SparkSession, documents: str, labelled: str, output_folder: str
) -> DataFrame:
    """Identify each document's language with a model trained on documents labelled with a lang column."""
    predictions = identify_languages(
        _read_corpus(spark, documents),
        fit_language_filters(_read_corpus(spark, labelled)),
    )
    return (
        materialize_to_parquet(predictions, output_folder).groupBy("lang_pred").count()
    )


def shard(
    spark: SparkSession,
    documents: str,
    output_folder: str,
    shards: int = 8,
    links: str | None = None,
) -> DataFrame:
    """Write balanced shards, co-locating identical texts or the documents connected in a --links table."""
    docs = _read_corpus(spark, documents)
    assignments = shard_documents(
        docs, shards, spark.read.parquet(links) if links else None
    )
    sharded = deduplicate_by_id(docs.drop("shard", "slot")).join(
        assignments.select("doc_id", "shard", "slot"), "doc_id"
    )
    sharded.write.parquet(output_folder, partitionBy="shard")
    return assignments.groupBy("shard").agg(
        count("*").alias("documents"), F.sum("size").alias("bytes")
    )


def encode(
    spark: SparkSession,
    documents: str,
    output_folder: str,
    tokenizer_file: str | None = None,
    end_id: int = END_ID,
) -> DataFrame:
    """Write the documents as range-coded token files."""
    files = write_token_files(
        _read_corpus(spark, documents), output_folder, tokenizer_file, end_id
    )
    return files.groupBy().sum("n_documents", "n_tokens", "n_bytes")


def verify(spark: SparkSession, token_folder: str) -> DataFrame:
    """Decode all token files in a folder, and fail if any is corrupt."""
    return verify_token_files(spark, token_folder).agg(
        count("*").alias("documents"), F.sum("n_tokens")
    )


def perplexity(
    spark: SparkSession, documents: str, training: str, output_folder: str
) -> DataFrame:
    """Score each document with a class bigram model fitted on the training documents."""
    scores = materialize_to_parquet(
        score_texts(
            _read_corpus(spark, documents),
            fit_class_model(_read_corpus(spark, training)),
        ),
        output_folder,
    )
    return scores.agg(
        F.pow(10, -F.sum("score") / F.sum("n_tokens")).alias("perplexity")
    )


def leaks(
    spark: SparkSession,
    documents: str,
    benchmark: str,
    output_folder: str,
    search: dict | None = None,
) -> DataFrame:
    """Flag the documents that contain a benchmark item. --search is a JSON object of search settings."""
    flagged = flag_contaminated(
        _read_corpus(spark, documents),
        spark.read.parquet(benchmark),
        LeakSearchSettings(**(search or {})),
    )
    return (
        materialize_to_parquet(flagged, output_folder).groupBy("contaminated").count()
    )


def toxicity(
    spark: SparkSession, documents: str, output_folder: str, labels: str | None = None
) -> DataFrame:
    """Score each document's toxicity with a lexicon, optionally extended by training on a --labels table."""
    docs = _read_corpus(spark, documents)
    model = (
        fit_toxicity(docs, spark.read.parquet(labels)) if labels else ToxicityModel()
    )
    return (
        materialize_to_parquet(score_toxicity(docs, model), output_folder)
        .groupBy("predicted")
        .count()
    )


def mix(
    spark: SparkSession,
    documents: str,
    weights: str,
    output_folder: str,
    settings: dict | None = None,
) -> DataFrame:
    """Write the blocks of a data mixture, given a JSON file of per-source weights. --settings is a JSON object."""
    docs = _read_corpus(spark, documents)
    mix_plan = mix_sources(
        docs, read_json(spark, weights), MixSettings(**(settings or {}))
    )
    mix_plan.blocks(docs).write.parquet(output_folder)
    return mix_plan.usage().groupBy("source", "target").sum("taken")


def _read_corpus(spark: SparkSession, path: str) -> DataFrame:
    use_small_batches(spark)
    return repartition_if_needed(spark.read.parquet(path))


COMMANDS = {
    "quality": quality,
    "near-duplicates": near_duplicates,
    "licenses": licenses,
    "languages": languages,
    "shard": shard,
    "encode": encode,
    "verify": verify,
    "perplexity": perplexity,
    "leaks": leaks,
    "toxicity": toxicity,
    "mix": mix,
}
