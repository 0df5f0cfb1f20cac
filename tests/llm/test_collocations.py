"""Tests for counting quotient filter round trips and for collocations against naive counts."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flightlake.llm.collocations import plan_merge_levels, score_phrases
from flightlake.llm.quotient_filter import FilterLayout, KeySpace, count_keys
from tests.llm import plain
from tests.support.comparing import as_tuples


def random_text(seed):
    rng = random.Random(seed)
    words = [
        "a",
        "B",
        "é",
        "É",
        "😀",
        "\uffff",
        "new york",
        "new york city",
        "as it were",
        "x y",
        f"rare{seed}",
    ]
    separators = [" "] * 12 + ["\t ", ". ", ",", "\n", "\x0b", " ?! "]
    return "".join(
        rng.choice(words) + rng.choice(separators) for _ in range(rng.randrange(120))
    ).rstrip(" ")


@settings(deadline=None)
@given(
    st.data(),
    st.integers(2, 4),
    st.integers(16, 32),
    st.integers(0, 5000),
    st.integers(0, 40),
)
def test_merged_filters_round_trip_ngrams_and_counts(
    data, n, id_bits, num_keys, range_bits
):
    ids = st.integers(0, 2) | st.integers(0, 2**id_bits - 1)
    shards = data.draw(
        st.lists(
            st.dictionaries(st.tuples(*[ids] * n), st.integers(1, 2**60)), max_size=3
        )
    )
    layout = FilterLayout.fitting(KeySpace(n, id_bits), num_keys, range_bits)

    def encode_shard(shard):
        cols = np.array(list(shard), np.uint64).reshape(-1, n).T
        return pa.table(
            layout.encode(
                count_keys(
                    *layout.space.keys(cols), np.array(list(shard.values()), np.int64)
                )
            )
        )

    heads, tails, counts = layout.merge(
        pa.concat_tables(map(encode_shard, [{}, *shards]))
    )
    actual = sorted(
        zip(map(tuple, layout.space.ids(heads, tails).tolist()), counts.tolist())
    )
    assert actual == sorted(sum(map(Counter, shards), Counter()).items())


def test_distinct_keys_with_same_head_are_counted_separately():
    key_counts = count_keys(
        np.array([5, 5, 1, 5, 5] * 9, np.uint64),
        np.array([2, 1, 2, 2, 0] * 9, np.uint64),
    )
    assert [column.tolist() for column in key_counts] == [
        [1, 5, 5, 5],
        [2, 0, 1, 2],
        [9, 9, 9, 18],
    ]


def test_filter_is_compact_and_balanced_for_similar_ngrams():
    space = KeySpace(2, 18)
    word_ids = np.arange(200_000)
    slices = FilterLayout.fitting(space, len(word_ids), 4).encode(
        count_keys(*space.keys([word_ids * 0 + 1, word_ids]))
    )
    sizes = [len(slots) for slots in slices["slots"].to_pylist()]
    assert len(sizes) == 16 and max(sizes) < 1.1 * min(sizes)
    assert sum(sizes) + slices["occupied"].nbytes < 3.3 * len(word_ids)


@pytest.mark.parametrize("terabytes", [0.0005, 0.03, 1, 100])
def test_merge_plan_keeps_slices_large_and_tasks_small_at_any_scale(terabytes):
    words_per_shard = 2**23 // 6
    total_words = int(terabytes * 2**40 / 6)
    for level in plan_merge_levels(24, total_words, words_per_shard, fan_out_bits=12):
        assert level.keys_per_filter / 2**level.range_bits > 100
        assert total_words / 2**level.range_bits / level.pools <= words_per_shard


def test_scores_and_subphrase_pruning_are_exact_beyond_64_bits(spark):
    unit = 10**18
    words = [([n], 9 * unit, "xx", word) for n, word in enumerate("abc")]
    phrases = [
        ([0, 1], 5 * unit, None, None),
        ([1, 2], 5 * unit + 1, None, None),
        ([0, 1, 2], 4 * unit, None, None),
    ]
    counts_df = spark.createDataFrame(
        words + phrases, "ids array<long>, count long, lang string, word string"
    )
    # Both splits of "a b c" have the same score after truncation, so the first one is used.
    assert as_tuples(score_phrases(counts_df, 80), "phrase", "l", "r", "score") == [
        ("a b c", 9 * unit, 5 * unit + 1, 571_428),
        ("b c", 9 * unit, 9 * unit, 555_555),
    ]
