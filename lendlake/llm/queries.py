"""Queries that run the corpus operators with production settings, given a Spark session and a dataset folder."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm import (
    classifier,
    decontamination,
    divergence,
    jaccard_join,
    line_dedup,
    packing,
    site_quality,
    style_tree,
    suffix_tree,
    surrogates,
)
from lendlake.sources.filesystem import literal
from lendlake.sources.parallelism import repartition_small_table
from lendlake.sources.scratch import ship_package

# Spark redacts settings with "secret" in their name from its logs.
SURROGATE_KEY_SETTING = "spark.lendlake.surrogates.secret"
_DEMO_KEY = "for demonstrations only"
_FOLDS = 10


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``pages``, and ship this package so executors can import it."""
    ship_package(spark)
    return repartition_small_table(
        spark.read.parquet(literal(f"{folder.rstrip('/')}/{table_name}.parquet"))
    )


def tokenizer_file(folder: str | None = None) -> str:
    """Return the path of the byte-level BPE vocabulary in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fit_quality_detectors(
    docs_df: DataFrame, labels_df: DataFrame
) -> dict[str, classifier.Detector]:
    """Fit the junk and toxicity detectors on the labeled documents."""
    return classifier.fit(
        docs_df,
        labels_df,
        {"junk": F.col("quality") == 0, "toxicity": F.col("toxic") == 1},
    )


def document_host_and_path() -> tuple[Column, Column]:
    """Return ``source`` and ``lang`` as the host and path columns, since documents have no URL."""
    return F.col("source"), F.col("lang")


def divergence_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each document resembles typical text in its language."""
    docs_df = read_table(spark, folder, "documents")
    return divergence.apply_rules(docs_df, divergence.fit_language_profiles(docs_df))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or lightly paraphrased."""
    return decontamination.flag_contaminated(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def suffix_tree_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's likelihood under a suffix tree trained on a 90% split. Null ids are held out."""
    docs_df = read_table(spark, folder, "documents")
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % _FOLDS == 0, F.lit(True)
    )
    model = suffix_tree.fit(docs_df.filter(~is_held_out))
    return suffix_tree.score(docs_df, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "mean_context_length",
    )


def personal_data_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudonymize the PII in each document. Set ``SURROGATE_KEY_SETTING`` before using this on real data."""
    secret_key = spark.conf.get(SURROGATE_KEY_SETTING, _DEMO_KEY).encode()
    pseudonymized_df = surrogates.pseudonymize(
        read_table(spark, folder, "documents"), secret_key
    )
    return pseudonymized_df.withColumn("n_replaced", F.size("spans").cast("long"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to its group of exact and near duplicates."""
    return jaccard_join.find_duplicate_groups(read_table(spark, folder, "documents"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from each document."""
    deduped_df = line_dedup.remove_duplicate_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return deduped_df.withColumn(
        "n_removed_lines", F.size("removed_lines").cast("long")
    )


def packed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 1024-token windows that match the corpus's source mix, and return each segment's position."""
    segments_df = packing.pack_documents(
        read_table(spark, folder, "documents"), tokenizer_file()
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def site_aware_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each document for junk and toxicity, using its text and the other documents from its site."""
    docs_df = read_table(spark, folder, "documents")
    return site_quality.classify(
        docs_df,
        fit_quality_detectors(docs_df, read_table(spark, folder, "labels")),
        *document_host_and_path(),
    )


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    return style_tree.extract_main_text(read_table(spark, folder, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )
