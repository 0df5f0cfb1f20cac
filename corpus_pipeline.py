"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of corpus tables. Every stage except the
last returns documents with all input columns preserved. All stages drop rows with a null ``doc_id``, deduplicate by
id, treat null text as empty, process text without truncation, and return an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, size, struct

from flightlake.llm.corpus import (
    stage_lookup_table,
    deduplicate_by_key,
    read_corpus_table,
)
from flightlake.llm.decontamination import find_contamination
from flightlake.llm.importance import select_quality_documents
from flightlake.llm.near_dedup import find_near_duplicates
from flightlake.llm.packing import pack_documents
from flightlake.llm.secret_scan import EXAMPLE, mask_secrets, scan_secrets
from flightlake.operators.staging import IterationCheckpointer


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling on quality labels. Keep all if the labels are uninformative."""
    decisions = select_quality_documents(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return _exclude_docs(docs, decisions.filter(~col("kept")))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id per cluster. Documents with no words are always kept."""
    return _exclude_docs(docs, find_near_duplicates(docs).filter(~col("kept")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item, or contain a shorter item in full."""
    report = find_contamination(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), slop=0
    )
    return _exclude_docs(docs, report.filter(size("hits") > 0))


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets, except example values that appear in many sources, and update ``n_chars``."""
    return mask_secrets(
        docs,
        scan_secrets(docs).filter(col("verdict") != EXAMPLE),
        length_column="n_chars",
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk with its token ids and their checksum."""
    return pack_documents(docs).withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("quality_classifier", keep_quality),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", mask_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each stage's output to the shared directory.

    A checkpoint is deleted once the next is written, so at most two Parquet copies of the corpus exist at a time.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        docs = checkpointer.advance(stage, spark, docs, sf_dir)
    return docs


def _exclude_docs(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    deduped_df = deduplicate_by_key(docs).select("doc_id", struct("*").alias("row"))
    return deduped_df.join(
        stage_lookup_table(rejected_df.select("doc_id")), "doc_id", "left_anti"
    ).select("row.*")
