"""Shared utilities for reading, normalizing and joining corpus tables."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    length,
    lit,
    lower,
    make_valid_utf8,
    max_by,
    octet_length,
    shiftrightunsigned,
    struct,
    to_json,
    translate,
    when,
    xxhash64,
)

from flightlake.operators.skew import balanced_join, salted_join
from flightlake.operators.staging import (
    materialize_with_metrics,
    repartition_across_cores,
)

MAX_BROADCAST_BYTES = 16 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Drop rows with a null key and deduplicate the rest, keeping the row with the greatest ``content`` per key.

    Duplicates are detected by shuffling only the key column. Full rows are shuffled only for duplicated keys.
    """
    df = df.filter(col(key).isNotNull())
    duplicate_keys = df.select(key).groupBy(key).count().filter("count > 1").select(key)
    if duplicate_keys.isEmpty():
        return df
    duplicate_keys = stage_lookup_table(duplicate_keys)
    df = df.select(key, struct("*").alias("row"))
    max_row = max_by("row", struct(col("row")[content], to_json("row"))).alias("row")
    deduplicated = df.join(duplicate_keys, key, "left_semi").groupBy(key).agg(max_row)
    return df.join(duplicate_keys, key, "left_anti").union(deduplicated).select("row.*")


def select_document_texts(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Return one row per document with ``doc_id``, a non-null ``text`` and any ``extra_columns``."""
    aliased_columns = (column.alias(name) for name, column in extra_columns.items())
    df = docs.select(
        col("doc_id").cast("long"), col("text").cast("string"), *aliased_columns
    )
    return repartition_across_cores(deduplicate_by_key(df)).withColumn(
        "text", coalesce(make_valid_utf8("text"), lit(""))
    )


def ascii_lower(word: Column | str) -> Column:
    """Lowercase ASCII letters only.

    ``translate`` preserves other alphabets but is slow, so it is used only for words with non-ASCII characters.
    """
    is_ascii = octet_length(word) == length(word)
    return when(is_ascii, lower(word)).otherwise(
        translate(word, string.ascii_uppercase, string.ascii_lowercase)
    )


def total_text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(octet_length("text"))).first()[0] or 0


def repartition_per_core(df: DataFrame) -> DataFrame:
    """Repartition a narrow summary to one partition per core, to avoid staging many small files after a wide shuffle.

    Round-robin partitioning assigns rows by their sorted bytes, so values must be deterministic across task retries.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def stage_lookup_table(df: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join, with a broadcast hint if its measured size allows it.

    Larger tables are left to a shuffle join.
    """
    staged, can_broadcast = _stage_and_check_broadcast(df)
    return broadcast(staged) if can_broadcast else staged


def skew_join_with_counts(
    df: DataFrame, key_counts: DataFrame, key: str, spread_by: str = "doc_id"
) -> DataFrame:
    """Join ``df`` to ``key_counts``, which has one row per ``key`` and that key's row count in ``matches``.

    ``key_counts`` is broadcast if its measured size allows it. Otherwise hot keys are salted, so it must contain
    every hot key. Use :func:`skew_join_lookup` if some may be missing.
    """
    staged, can_broadcast = _stage_and_check_broadcast(key_counts)
    if can_broadcast:
        return df.join(broadcast(staged.drop("matches")), key)
    return salted_join(df, staged, [key], spread_by=spread_by)


def skew_join_lookup(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join distinct rows, possibly skewed on ``key``, to a smaller table that may have duplicate or missing keys.

    ``lookup`` is broadcast if its measured size allows it. Otherwise the keys of ``df`` are counted and hot keys are
    salted.
    """
    return make_lookup_joiner(lookup, key, how)(df)


def make_lookup_joiner(
    lookup: DataFrame, key: str, how: str = "inner"
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable :func:`skew_join_lookup` function that stages ``lookup`` only once."""
    staged, can_broadcast = _stage_and_check_broadcast(lookup)
    if can_broadcast:
        return lambda df: df.join(broadcast(staged), key, how)
    return lambda df: balanced_join(df, staged, [key], how)


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the columns to a pseudo-random number in the open interval (0, 1), deterministic across task retries."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / 2**52


def _stage_and_check_broadcast(df: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize ``df`` and return it with a flag for whether it is small enough to broadcast.

    The size estimate supports numeric, string, binary and numeric array columns.
    """
    string_sizes = [
        octet_length(name) for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    array_sizes = [
        8 * array_size(name).cast("long")
        for name, dtype in df.dtypes
        if dtype.startswith("array")
    ]
    row_bytes = sum(
        (coalesce(size, lit(0)) for size in string_sizes + array_sizes),
        lit(8 * len(df.columns) + 8),
    )
    staged, metrics = materialize_with_metrics(
        repartition_per_core(df), bytes=F.sum(row_bytes)
    )
    return staged, (metrics["bytes"] or 0) <= MAX_BROADCAST_BYTES
