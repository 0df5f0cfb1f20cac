"""Queries that apply each operator to a directory of corpus tables and return a compact report.

The tables are ``documents``, ``labels``, ``benchmark`` and ``embeddings``. Reports contain hashes instead of texts and
token ids, so that two runs can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_sort,
    col,
    collect_list,
    concat_ws,
    count_if,
    crc32,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    struct,
    trim,
    unhex,
    when,
)

from flightlake.llm.collocations import mine_collocations
from flightlake.llm.corpus import select_document_texts, read_corpus_table
from flightlake.llm.decontamination import find_contamination
from flightlake.llm.importance import select_quality_documents
from flightlake.llm.language_id import identify_languages, train_language_model
from flightlake.llm.near_dedup import find_near_duplicates
from flightlake.llm.packing import pack_documents
from flightlake.llm.secret_scan import EXAMPLE, SECRET_KINDS, LIVE, RULES, scan_secrets
from flightlake.llm.sharding import build_star_edges, shard_linked_documents
from flightlake.llm.spelling import group_spelling_variants, extract_word_occurrences
from flightlake.llm.substring_dedup import remove_repeated_windows
from flightlake.llm.suffix_dedup import remove_repeated_bytes
from flightlake.llm.toxicity import score_toxicity, train_toxicity_model
from flightlake.llm.vector_search import build_pivot_index, quantize, search_top_k
from flightlake.operators.staging import materialize


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in 2,048-token sequences, with a checksum of its token ids."""
    pieces = pack_documents(read_corpus_table(spark, data_dir, "documents"))
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def repeated_word_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents, and return word counts and a hash of each remaining text."""
    cleaned = remove_repeated_windows(read_corpus_table(spark, data_dir, "documents"))
    normalized_text = trim(
        regexp_replace("kept", r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight relative to those labeled good, and whether resampling selects it."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return select_quality_documents(docs, labels)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained with a quarter of the documents held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~_is_held_out()))
    )
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at a Jaccard similarity threshold of 0.75 over 5-word shingles."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of nearly equal byte size, co-locating identical texts.

    A null text is treated as empty, with size 1 and checksum 0.
    """
    doc_metadata = materialize(
        select_document_texts(read_corpus_table(spark, data_dir, "documents")).select(
            "doc_id",
            (octet_length("text") + 1).alias("size"),
            crc32("text").alias("text_crc32"),
            unhex(sha2("text", 256)).alias("digest"),
        )
    )
    assignments = shard_linked_documents(
        doc_metadata, build_star_edges(doc_metadata, "digest"), shards=16, slack=0.001
    )
    return assignments.join(
        doc_metadata.select("doc_id", "text_crc32"), "doc_id"
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other vectors by quantized inner product for each vector whose id is divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = materialize(
        embeddings.select("vec_id", quantize("embedding").alias("vector"))
    )
    return search_top_k(
        build_pivot_index(vectors), vectors.filter(col("vec_id") % 50 == 0)
    )


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings that occurred earlier, and return byte counts and a hash of each remaining text."""
    cleaned = remove_repeated_bytes(read_corpus_table(spark, data_dir, "documents"))
    span_count = size("removed").cast("long").alias("n_spans")
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        span_count,
        sha2("kept", 256).alias("kept_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets, counted by kind and verdict and listed as ``kind:start:end``.

    ``base_sha256`` is a hash of that list, excluding findings that are detected only through their ownership.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    kind, verdict = col("kind"), col("verdict")
    span = struct(
        "start",
        array_position(lit(SECRET_KINDS), kind),
        concat_ws(":", kind, "start", "end").alias("text"),
    )

    def format_spans(spans: Column) -> Column:
        return array_join(array_sort(collect_list(spans))["text"], ",")

    doc_ids = docs.select(col("doc_id").cast("long")).dropna().distinct()
    return (
        doc_ids.join(scan_secrets(docs), "doc_id", "left")
        .groupBy("doc_id")
        .agg(
            *(count_if(kind == rule.kind).alias(f"n_{rule.kind}") for rule in RULES),
            sha2(
                format_spans(when(kind.isin([rule.kind for rule in RULES]), span)), 256
            ).alias("base_sha256"),
            format_spans(when(kind.isNotNull(), span)).alias("spans"),
            count_if(verdict == LIVE).alias("n_live"),
            count_if(verdict == EXAMPLE).alias("n_examples"),
        )
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap 10-word benchmark passages, and summarize the matching items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    items_csv = array_join(array_sort(col("items").cast("array<string>")), ",")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        size("hits").cast("long").alias("n_hit"),
        size("items").cast("long").alias("n_items"),
        sha2(items_csv, 256).alias("items_sha256"),
        (size("hits") > 0).alias("contaminated"),
        size("near_items").cast("long").alias("n_near_items"),
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recurring word of five or more letters with its more frequent spelling at edit distance 1, if any."""
    return group_spelling_variants(
        extract_word_occurrences(read_corpus_table(spark, data_dir, "documents"))
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 phrases of two to four words, ranked by how rarely their parts occur apart."""
    return mine_collocations(read_corpus_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained with a quarter of the labels held out."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = score_toxicity(
        docs, train_toxicity_model(docs, labels.filter(~_is_held_out()))
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2
