"""Benchmark contamination detection with a positional inverted index, using only DataFrame operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_sort,
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    transform,
    when,
)

from flightlake.llm.corpus import (
    ascii_lower,
    select_document_texts,
    repartition_per_core,
    skew_join_lookup,
    stage_lookup_table,
)
from flightlake.operators.staging import materialize

# A word is a run of ASCII letters, digits and any non-ASCII characters.
_WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
_POSITION_BUCKET_WORDS = 32


def build_postings(docs: DataFrame, terms: DataFrame | None = None) -> DataFrame:
    """Materialize the ``term``, ``doc_id`` and ``position`` of every word, with ASCII letters lowercased.

    Each document ends with a sentinel row whose term is null and whose position is the word count, 0 for a null or
    empty text. If distinct ``terms`` are given, only their posting lists and the sentinels are stored, which is enough
    to search for them. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    words_with_sentinel = array_append(_extract_words("text"), lit(None).cast("string"))
    words = select_document_texts(docs).select(
        "doc_id", posexplode(words_with_sentinel).alias("position", "word")
    )
    postings = words.select(ascii_lower("word").alias("term"), "doc_id", "position")
    if terms is not None:
        query_terms = terms.select("term", lit(True).alias("wanted"))
        postings = (
            skew_join_lookup(postings, query_terms, "term", "left")
            .filter("wanted OR term IS NULL")
            .drop("wanted")
        )
    return materialize(postings)


def extract_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return ``item_id`` and ``terms`` for each sliding window of ``window`` words in a benchmark item.

    A shorter item yields a single window with all its words, if it has any.
    """
    items = benchmark.select(
        "item_id",
        transform(_extract_words(col("text").cast("string")), ascii_lower).alias(
            "words"
        ),
    )
    items = materialize(items).filter(size("words") > 0)
    window_starts = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    terms = F.slice("words", col("first"), window).alias("terms")
    return items.withColumn("first", explode(window_starts)).select("item_id", terms)


def find_phrases(postings: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Return the ``doc_id``, ``start`` and ``exact`` flag of each occurrence of a phrase.

    ``phrases`` has a unique ``phrase_id`` and its ``terms``. Each posting of a phrase's rarest term gives a candidate
    start. A candidate matches if every other term occurs within ``slop`` words of its expected position, and is exact
    if all terms are at their expected positions. The posting list of the second rarest term is intersected first, so
    long lists are joined only for the few remaining documents.
    """
    phrase_terms = phrases.select(
        "phrase_id",
        size("terms").alias("length"),
        posexplode("terms").alias("offset", "term"),
    )
    frequencies = (
        postings.groupBy("term")
        .count()
        .join(phrase_terms.select("term").distinct(), "term")
    )
    # Terms without postings sort first, so a phrase that cannot match produces no candidates.
    rarity_rank = row_number().over(
        Window.partitionBy("phrase_id").orderBy(asc_nulls_first("count"), "offset")
    )
    phrase_terms = materialize(
        repartition_per_core(
            skew_join_lookup(phrase_terms, frequencies, "term", "left").withColumn(
                "rarity", rarity_rank
            )
        )
    )

    rarest_postings = skew_join_lookup(
        postings, phrase_terms.filter("rarity = 1"), "term"
    )
    candidates = rarest_postings.select(
        "phrase_id",
        "length",
        "doc_id",
        (col("position") - col("offset")).alias("start"),
    )
    second_rarest_terms = phrase_terms.filter(col("rarity") == least("length", lit(2)))
    second_rarest_postings = skew_join_lookup(
        postings, second_rarest_terms.select("term").distinct(), "term", "left_semi"
    )
    candidates = materialize(
        repartition_per_core(
            _intersect_postings(
                candidates, second_rarest_terms, second_rarest_postings, slop, lit(1)
            )
        )
    )
    candidate_postings = postings.join(
        stage_lookup_table(candidates.select("doc_id").distinct()),
        "doc_id",
        "left_semi",
    )
    return _intersect_postings(
        candidates, phrase_terms, candidate_postings, slop, col("length")
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 2
) -> DataFrame:
    """Report each document's overlap with word windows from ``benchmark``, a table of ``item_id`` and ``text``.

    Returns ``doc_id``, ``n_words``, ``hits`` (sorted positions of the words covered by an exact match), ``items``
    (sorted ids of items with an exact match) and ``near_items`` (sorted ids of items that match only within ``slop``,
    see :func:`find_phrases`). A null or empty text in either table has no words. Items with a null id produce hits
    but are not listed, and texts that share an item id are reported as one item. Documents with a null id are
    dropped, and the rest are deduplicated by id.
    """
    if window < 1 or slop < 0:
        raise ValueError(
            "A window has at least one word, and the slop is not negative."
        )
    windows = extract_benchmark_windows(benchmark, window)
    phrases = repartition_per_core(windows.select("terms").distinct())
    phrases = materialize(
        phrases.withColumn("phrase_id", monotonically_increasing_id())
    )
    postings = build_postings(
        docs, phrases.select(explode("terms").alias("term")).distinct()
    )
    matches = materialize(repartition_per_core(find_phrases(postings, phrases, slop)))

    matched_positions = explode(
        sequence("start", col("start") + col("length") - 1)
    ).alias("position")
    hits = matches.filter("exact").select("doc_id", matched_positions).groupBy("doc_id")
    hits = hits.agg(array_sort(collect_set("position")).alias("hits"))
    phrase_items = (
        windows.join(phrases, "terms").select("phrase_id", "item_id").distinct()
    )
    item_matches = skew_join_lookup(
        matches.select("doc_id", "phrase_id", "exact").distinct(),
        phrase_items,
        "phrase_id",
    )
    exact_items = collect_set(when(col("exact"), col("item_id")))
    items = item_matches.groupBy("doc_id").agg(
        array_sort(exact_items).alias("items"),
        array_sort(array_except(collect_set("item_id"), exact_items)).alias(
            "near_items"
        ),
    )
    word_counts = postings.filter("term IS NULL").select(
        "doc_id", col("position").cast("long").alias("n_words")
    )
    report = word_counts.join(hits, "doc_id", "left").join(items, "doc_id", "left")
    return report.withColumns(
        {name: coalesce(name, array()) for name in ("hits", "items", "near_items")}
    )


def _extract_words(text: Column | str) -> Column:
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def _intersect_postings(
    candidates: DataFrame,
    phrase_terms: DataFrame,
    postings: DataFrame,
    slop: int,
    required_matches: Column,
) -> DataFrame:
    """Return the candidates for which ``required_matches`` phrase terms have a posting within ``slop``.

    The join key is document, term and position bucket, which avoids skew on frequent terms in very long documents.
    """
    expected_position = col("start") + col("offset")
    position_buckets = sequence(
        floor((expected_position - slop) / _POSITION_BUCKET_WORDS),
        floor((expected_position + slop) / _POSITION_BUCKET_WORDS),
    )
    probes = skew_join_lookup(
        candidates, phrase_terms.select("phrase_id", "offset", "term"), "phrase_id"
    )
    grouped_matches = (
        probes.withColumn("zone", explode(position_buckets))
        .join(
            postings.withColumn(
                "zone", floor(col("position") / _POSITION_BUCKET_WORDS)
            ),
            ["doc_id", "term", "zone"],
        )
        .withColumn("shift", F.abs(col("position") - expected_position))
        .filter(col("shift") <= slop)
        .groupBy("phrase_id", "length", "doc_id", "start")
    )
    match_counts = grouped_matches.agg(
        count_distinct("offset").alias("near"),
        count_if(col("shift") == 0).alias("in_place"),
    )
    matched = match_counts.filter(col("near") == required_matches)
    return matched.select(
        "phrase_id",
        "length",
        "doc_id",
        "start",
        (col("in_place") == required_matches).alias("exact"),
    )
