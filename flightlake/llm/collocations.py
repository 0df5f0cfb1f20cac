"""Collocation mining from exact n-gram counts stored in counting quotient filters.

Each corpus shard counts its word-id n-grams into filters, which are sliced by key range and merged across shards.
Bigrams are counted first, because a longer phrase can be frequent only if all its bigrams are (Apriori pruning).

The number of slices per filter is bounded. A corpus that needs more ranges is merged in several levels, each of which
narrows the ranges and combines more shards, so slices stay large and tasks stay small at any corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    array_sort,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    element_at,
    explode,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from flightlake.llm.corpus import (
    repartition_per_core,
    skew_join_lookup,
    make_lookup_joiner,
)
from flightlake.llm.quotient_filter import (
    MAX_WORDS,
    MIN_ID_BITS,
    SLICE_SCHEMA,
    KeyCounts,
    FilterLayout,
    KeySpace,
    count_keys,
)
from flightlake.llm.tasks import Columns, map_groups, map_partitions
from flightlake.llm.word_streams import iter_word_id_batches, encode_corpus
from flightlake.operators.relational import union_batches
from flightlake.operators.staging import materialize, materialize_with_metrics

_FILTER_SCHEMA = f"words int, pool long, {SLICE_SCHEMA}"
_TEXT_BYTES_PER_WORD = 6
_RANGES_PER_TASK = 2
# Frequent bigrams are broadcast as a 16 MB bit vector of quotients. False positives only cause extra counting.
_PREFILTER_BITS = 27


@dataclass(frozen=True)
class MergeLevel:
    """One level of the merge tree. Each task merges one key range of the filters from one of ``pools`` shard groups."""

    id_bits: int
    keys_per_filter: int
    range_bits: int
    pools: int

    def shape(self, ngram_size: int) -> FilterLayout:
        return FilterLayout.fitting(
            KeySpace(ngram_size, self.id_bits), self.keys_per_filter, self.range_bits
        )

    def slices(self, key_counts: KeyCounts, ngram_size: int, source: int) -> Columns:
        columns = self.shape(ngram_size).encode(key_counts)
        num_rows = len(columns["range"])
        return {
            "words": np.full(num_rows, ngram_size),
            "pool": np.full(num_rows, source % self.pools),
            **columns,
        }


def mine_collocations(
    docs: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    top: int | None = 2000,
    subsumption_percent: int = 80,
) -> DataFrame:
    """Rank each language's phrases of 2 to ``max_words`` words that occur at least ``min_count`` times.

    A phrase with count ``a`` can be split into a prefix with count ``l`` and a suffix with count ``r``. Its ``score``
    is the minimum Dice coefficient ``2a / (l + r)`` over all splits, in integer millionths, with ties going to the
    leftmost split. A phrase is dropped as subsumed if a longer frequent phrase that contains it has at least
    ``subsumption_percent`` percent of its count. All arithmetic is exact.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, the language's word count ``n``, and ``score`` for the
    ``top`` phrases by score, then count, then byte order. With ``top=None``, all phrases are returned without a rank.
    See :func:`count_phrases` for how words, languages, nulls and duplicates are handled.
    """
    counts_df, totals_df = count_phrases(docs, min_count, max_words)
    scored_df = score_phrases(counts_df, subsumption_percent)
    if top is not None:
        scored_df = _top_k_per_language(scored_df, top)
    rank_cols = ["rank"] * (top is not None)
    return skew_join_lookup(scored_df, totals_df, "lang").select(
        "lang", *rank_cols, "phrase", "a", "l", "r", "n", "score"
    )


def count_phrases(
    docs: DataFrame,
    min_count: int,
    max_words: int,
    shard_bytes: int = 8 * 2**20,
    fan_out_bits: int = 12,
) -> tuple[DataFrame, DataFrame]:
    """Count all n-grams of 1 to ``max_words`` words per language, including overlapping occurrences.

    Returns two DataFrames. The first has the word ``ids`` and ``count`` of each n-gram that occurs at least
    ``min_count`` times, plus ``lang`` and ``word`` for unigrams. The second has each ``lang`` and its word count ``n``.

    Text is ASCII-lowercased and never truncated. Null or empty text has no words, and a null ``lang`` becomes ``und``.
    Rows with a null id are dropped and the rest are deduplicated by id. Each task holds the n-grams of about
    ``shard_bytes`` of text and splits them into at most ``2**fan_out_bits`` slices; neither setting affects the result.
    """
    if not 2 <= max_words <= MAX_WORDS:
        raise ValueError(f"A phrase has 2 to {MAX_WORDS} words.")
    corpus = encode_corpus(docs, min_count, shard_bytes)
    shard_words = shard_bytes // _TEXT_BYTES_PER_WORD + 1
    levels = plan_merge_levels(
        max(corpus.last_id.bit_length(), MIN_ID_BITS),
        corpus.words,
        shard_words,
        fan_out_bits,
    )

    def count_frequent_ngrams(
        sizes: range, marks: Broadcast | None = None
    ) -> DataFrame:
        count_fn = partial(
            _count_shards,
            sizes=sizes,
            marks=marks,
            level=levels[0],
            shard_words=shard_words,
        )
        filters_df = map_partitions(corpus.streams, count_fn, _FILTER_SCHEMA)
        num_tasks = 2 ** levels[-1].range_bits // _RANGES_PER_TASK
        merge = partial(map_groups, keys=["words", "range", "pool"], tasks=num_tasks)
        for level, next_level in pairwise(levels):
            filters_df = merge(
                filters_df,
                function=partial(
                    _merge_to_next_level, level=level, following=next_level
                ),
                schema=_FILTER_SCHEMA,
            )
        extract_fn = partial(
            _extract_frequent_phrases, level=levels[-1], min_count=min_count
        )
        phrases_df = merge(
            filters_df,
            function=extract_fn,
            schema="ids array<long>, count long, mark int",
        )
        return materialize(repartition_per_core(phrases_df))

    bigrams_df = count_frequent_ngrams(range(2, 3))
    count_dfs = [
        corpus.vocabulary.select(array("id").alias("ids"), "count", "lang", "word"),
        bigrams_df,
    ]
    if max_words > 2:
        count_dfs.append(
            count_frequent_ngrams(
                range(3, max_words + 1),
                docs.sparkSession.sparkContext.broadcast(_build_bit_vector(bigrams_df)),
            )
        )
    return union_batches(*count_dfs).drop("mark"), corpus.totals


def score_phrases(counts_df: DataFrame, subsumption_percent: int) -> DataFrame:
    """Return ``lang``, ``phrase``, ``a``, ``l``, ``r`` and ``score`` for phrases not subsumed by a longer one."""
    phrases_df = counts_df.filter(isnull("word")).selectExpr("ids", "count AS a")
    vocab_df = counts_df.filter(isnotnull("word")).selectExpr(
        "ids[0] AS id", "struct(lang, word, count) AS entry"
    )
    decoded_df = phrases_df
    entry_cols = [f"entry{n}" for n in range(MAX_WORDS)]
    join_vocab = make_lookup_joiner(vocab_df, "id", "left")
    for position, col_name in enumerate(entry_cols):
        decoded_df = join_vocab(
            decoded_df.withColumn("id", get("ids", position))
        ).withColumnRenamed("entry", col_name)
    decoded_df = decoded_df.withColumn(
        "entries", array_compact(array(*entry_cols))
    ).selectExpr(
        "ids",
        "a",
        "entries[0].lang AS lang",
        "array_join(entries.word, ' ') AS phrase",
        "entries.count AS singles",
    )

    def to_decimal(count: Column) -> Column:
        return count.cast("decimal(20, 0)")

    def score_split(left_count: Column, split_index: Column) -> Column:
        right_count = coalesce(get("rights", split_index), element_at("singles", -1))
        score = call_function(
            "div",
            to_decimal(col("a")) * 2_000_000,
            to_decimal(left_count) + to_decimal(right_count),
        )
        return struct(
            score.alias("score"),
            split_index.alias("place"),
            left_count.alias("l"),
            right_count.alias("r"),
        )

    left_counts = concat(F.slice("singles", 1, 1), coalesce("lefts", array()))
    is_subsumed = (
        to_decimal(col("longer_a")) * 100 >= to_decimal(col("a")) * subsumption_percent
    )
    return (
        decoded_df.join(_add_nested_counts(phrases_df), "ids", "left")
        .filter(isnull("longer_a") | ~is_subsumed)
        .withColumn("weakest", array_min(transform(left_counts, score_split)))
        .select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")
    )


def _add_nested_counts(phrases_df: DataFrame) -> DataFrame:
    """Return each phrase's subphrase counts and ``longer_a``, the maximum count of any phrase that contains it.

    ``lefts`` and ``rights`` hold the counts of its multi-word prefixes and suffixes, ordered by split position.
    """
    size = F.size("whole")
    start = col("start")
    length = col("length")
    subphrases_df = (
        phrases_df.toDF("whole", "longer_a")
        .filter(size > 2)
        .withColumn("length", explode(sequence(lit(2), size - 1)))
        .withColumn("start", explode(sequence(lit(0), size - length)))
        .withColumn("ids", F.slice("whole", start + 1, length))
    )

    def collect_counts(condition: Column) -> Column:
        return array_sort(collect_list(when(condition, struct(start, length, "a"))))[
            "a"
        ]

    subphrase_counts = skew_join_lookup(subphrases_df, phrases_df, "ids").groupBy(
        col("whole").alias("ids")
    )
    subphrase_counts = subphrase_counts.agg(
        collect_counts(start == 0).alias("lefts"),
        collect_counts(start + length == size).alias("rights"),
    )
    return subphrase_counts.join(
        subphrases_df.groupBy("ids").agg(F.max("longer_a").alias("longer_a")),
        "ids",
        "full",
    )


def _top_k_per_language(scored_df: DataFrame, k: int) -> DataFrame:
    """Take the top ``k`` per salted bucket, then per language, so that no task sorts all phrases of a language."""
    scored_df, metrics = materialize_with_metrics(scored_df, phrases=F.count("*"))
    salt = pmod(xxhash64("phrase"), math.isqrt(metrics["phrases"] // max(k, 1)) + 1)
    for partition_keys in (["lang", salt], ["lang"]):
        window = Window.partitionBy(*partition_keys).orderBy(
            desc("score"), desc("a"), "phrase"
        )
        scored_df = scored_df.withColumn(
            "rank", row_number().over(window).cast("long")
        ).filter(col("rank") <= k)
    return scored_df


def plan_merge_levels(
    id_bits: int, total_words: int, shard_words: int, fan_out_bits: int
) -> list[MergeLevel]:
    """Plan the fewest merge levels that leave at most ``shard_words`` keys per range for a corpus of ``total_words``."""
    final_bits = max((total_words // shard_words).bit_length(), 1)
    num_levels = -(-final_bits // fan_out_bits)
    levels = []
    keys_per_filter = min(total_words, shard_words)
    for level_number in range(1, num_levels + 1):
        range_bits = final_bits * level_number // num_levels
        levels.append(
            MergeLevel(
                id_bits,
                keys_per_filter,
                range_bits,
                pools=2 ** (final_bits - range_bits),
            )
        )
        keys_per_filter = total_words // levels[-1].pools
    return levels


def _prefilter_indices(key_space: KeySpace, heads: np.ndarray) -> np.ndarray:
    return (heads >> np.uint64(key_space.head_bits - _PREFILTER_BITS)).astype(np.int32)


def _build_bit_vector(bigrams_df: DataFrame) -> np.ndarray:
    blocks = (
        bigrams_df.groupBy(expr("mark div 64"))
        .agg(expr("bit_or(shiftleft(1L, mark % 64))"))
        .toArrow()
    )
    bit_vector = np.zeros(2**_PREFILTER_BITS // 64, "<i8")
    bit_vector[blocks[0].to_numpy()] = blocks[1].to_numpy()
    return bit_vector.view(np.uint8)


def _count_shards(
    batches: Iterator[pa.RecordBatch],
    sizes: range,
    marks: Broadcast | None,
    level: MergeLevel,
    shard_words: int,
) -> Iterator[Columns]:
    bigram_space = level.shape(2).space
    for ids in iter_word_id_batches(batches, shard_words):
        starts = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
        if marks:
            bit_indices = _prefilter_indices(
                bigram_space, bigram_space.keys([ids[starts], ids[1:][starts]])[0]
            )
            starts = starts[marks.value[bit_indices >> 3] >> (bit_indices & 7) & 1 > 0]
        is_bigram_start = np.zeros(len(ids), bool)
        is_bigram_start[starts] = True
        for ngram_size in sizes:
            starts = starts[is_bigram_start[starts + ngram_size - 2]]
            keys = level.shape(ngram_size).space.keys(
                [ids[offset:][starts] for offset in range(ngram_size)]
            )
            yield level.slices(
                count_keys(*keys), ngram_size, source=xxhash.xxh3_64_intdigest(ids)
            )


def _merge_to_next_level(
    slices: pa.Table, level: MergeLevel, following: MergeLevel
) -> Columns:
    ngram_size = slices["words"][0].as_py()
    return following.slices(
        level.shape(ngram_size).merge(slices), ngram_size, slices["pool"][0].as_py()
    )


def _extract_frequent_phrases(
    slices: pa.Table, level: MergeLevel, min_count: int
) -> Columns:
    layout = level.shape(slices["words"][0].as_py())
    heads, tails, counts = layout.merge(slices)
    is_frequent = counts >= min_count
    ids = layout.space.ids(heads[is_frequent], tails[is_frequent]).astype(np.int64)
    id_lists = pa.LargeListArray.from_arrays(
        np.arange(len(ids) + 1) * layout.space.words, ids.ravel()
    )
    return {
        "ids": id_lists,
        "count": counts[is_frequent],
        "mark": _prefilter_indices(layout.space, heads[is_frequent]),
    }
