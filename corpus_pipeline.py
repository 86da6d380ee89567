"""Pipeline that turns raw documents into packed training windows.

Each stage takes a Spark session, the previous stage's output and the dataset directory. All stages except the last
preserve their input schema. Nulls, empty and long texts, duplicate rows and empty tables are handled as documented
by each stage's operator, and extra columns pass through regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm import (
    decontamination,
    jaccard_join,
    line_dedup,
    packing,
    site_quality,
)
from lendlake.llm.frames import Workspace
from lendlake.llm.queries import (
    fit_quality_detectors,
    read_table,
    document_host_and_path,
    tokenizer_file,
)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as junk or toxic from their text and site. Without labels, nothing is dropped."""
    return site_quality.drop_rejected(
        docs,
        fit_quality_detectors(docs, read_table(spark, sf_dir, "labels")),
        *document_host_and_path()
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that become blank as a result.

    ``n_chars`` is recomputed for modified texts. Other documents, including null and empty ones, are unchanged.
    """
    deduplicated_df = line_dedup.remove_duplicate_lines(
        docs.select(
            "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
        )
    )
    is_changed = F.size("removed_lines") > 0
    n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("row.n_chars"))
    row = F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    return (
        deduplicated_df.filter(~is_changed | F.col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of near-duplicates. Texts without words never count as duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks with token ids, packed into windows that all have the same source mix."""
    return packing.pack_documents(docs, tokenizer_file()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_windows),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with Workspace() as workspace:
        for _, stage in filter_stages:
            with workspace.pop_all():
                docs = workspace.store(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)
