"""Tests for spelling variant grouping against a brute-force all-pairs comparison."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string, lit

from flightlake.llm.spelling import assign_blocks, group_spelling_variants
from tests.llm import plain
from tests.support.comparing import as_tuples, assert_same_rows


def occurrences(spark, counts):
    return spark.createDataFrame(
        pa.table(
            {"word": [word for word, count in counts.items() for _ in range(count)]}
        )
    )


def short_words():
    rng = random.Random(0)
    return {
        "".join(rng.choices("abé😀", k=rng.randint(1, 7))): 2 ** rng.randrange(6)
        for _ in range(1200)
    }


def common_stem():
    rng = random.Random(1)
    suffixes = ("".join(rng.choices("xyz", k=rng.randrange(6))) for _ in range(500))
    return {f"sharedstem{suffix}": rng.randint(1, 9) for suffix in suffixes}


def large_alphabet():
    return {f"ab{chr(0x4E00 + n)}cd": 1 + n % 3 for n in range(300)} | {
        "abcd": 1,
        "ab\uffffcd": 7,
        "ab😀cd": 7,
    }


def long_words():
    stem = "ab" * 1500
    return {
        stem: 9,
        stem[1:]: 4,
        stem + "b": 1,
        f"{stem[:1500]}x{stem[1501:]}": 2,
        f"x{stem[1:-1]}x": 1,
        "a" * 3000: 1,
    }


@pytest.mark.parametrize(
    "words", [short_words, common_stem, large_alphabet, long_words]
)
def test_blocking_finds_each_single_edit_pair_once(spark, words):
    actual = group_spelling_variants(
        occurrences(spark, words()), min_length=1, min_count=1, block_words=40
    )
    assert_same_rows(actual, plain.spelling_groups(words()))


def test_variant_chain_resolves_to_one_root_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr("flightlake.llm.corpus.MAX_BROADCAST_BYTES", 0)
    chain = {"z" * (5 + step): 3 * 2**step for step in range(7)}
    actual = group_spelling_variants(
        occurrences(spark, chain | {None: 50, "": 50}), block_words=1
    )
    assert as_tuples(actual, "word", "root") == [(word, "z" * 11) for word in chain]


def test_length_count_and_frequency_ratio_boundaries(spark):
    counts = {
        "color": 3,
        "colour": 6,
        "colours": 11,
        "colors": 6,
        "colo": 99,
        "coloz": 2,
        "cloor": 3,
    }
    assert as_tuples(group_spelling_variants(occurrences(spark, counts))) == [
        ("cloor", None, "cloor", 3, 0, None),
        ("color", "colors", "colors", 3, 2, 6),
        ("colors", None, "colors", 6, 2, None),
        ("colour", None, "colour", 6, 2, None),
        ("colours", None, "colours", 11, 2, None),
    ]


def test_common_prefix_does_not_create_oversized_blocks(spark):
    vocabulary = spark.range(20_000).select(
        format_string("sharedstem%05d", "id").alias("word"), lit(1).alias("n")
    )
    sizes = assign_blocks(vocabulary, block_words=100).groupBy("block").count()
    assert sizes.agg(F.max("count")).first()[0] <= 100
