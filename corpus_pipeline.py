"""From raw documents to token files: language filter, near-duplicates, benchmark leaks, source mix, encoding.

Each stage takes the session, the documents that the stage before kept, and the folder of input tables. Null texts
leave at the first stage, and rows without an id or with a repeated one at the second. Further columns pass through
to the last stage untouched, whatever their names, and an empty table gives an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from commentmill.llm.corpus import use_small_batches
from commentmill.llm.decontamination import drop_contaminated
from commentmill.llm.language import fit_language_filters, keep_languages
from commentmill.llm.mixing import mix_sources
from commentmill.llm.near_duplicates import drop_near_duplicates
from commentmill.llm.queries import read_corpus_table, rotating_weights
from commentmill.llm.token_files import verify_token_files, write_token_files
from commentmill.runtime.sizing import repartition_if_needed
from commentmill.runtime.storage import materialize_to_parquet, new_temp_path

# Session config key for the token output folder, which must be new. If unset, files go under the checkpoint folder.
TOKEN_FOLDER_SETTING = "spark.commentmill.tokenFolder"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language filters on the labelled documents and drop documents that match none of the languages."""
    use_small_batches(spark)
    docs = repartition_if_needed(docs)
    return keep_languages(docs, fit_language_filters(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents that share 80% of their five-word shingles and keep the first of each cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table, verbatim or paraphrased."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample text by source weight. A document may be repeated, trimmed to its sampled passages or dropped."""
    mixed_df = mix_sources(docs, rotating_weights(docs)).passages(docs)
    return mixed_df.withColumn("n_chars", length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row to token files, then read the files back and list their documents."""
    folder = spark.conf.get(TOKEN_FOLDER_SETTING, None) or new_temp_path(
        spark, "tokens"
    )
    write_token_files(docs, folder)
    return verify_token_files(spark, folder)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_to_weights),
    ("token_output", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result in the shared checkpoint folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    folder = new_temp_path(spark, "pipeline")
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
