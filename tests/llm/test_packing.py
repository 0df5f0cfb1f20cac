"""Tests for tokenization, cut point selection and sequence packing."""

import itertools
import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from flightlake.llm.packing import find_optimal_cuts
from flightlake.llm.tokenizing import CachingTokenizer
from tests.llm import plain

TEXT_FRAGMENTS = [
    *"ab Z9.,!?;:'\"\n\t\r\x0b\x1c\0é日😀\x85\xa0\u2003\u3000",
    "'s",
    "'ll",
    "  ",
    " the",
    "<|endoftext|>",
]


def read_tokenizer_file(name):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def wordwise():
    return CachingTokenizer(read_tokenizer_file("byte_bpe_50k.json"))


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_caching_tokenizer_matches_full_text_tokenization(wordwise, texts):
    ids, offsets = wordwise.encode(pa.array(texts))
    expected = [
        plain.tokenizer().encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_caching_tokenizer_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        CachingTokenizer(read_tokenizer_file("word_bpe_49k.json"))


@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 12)), min_size=1, max_size=9)
)
def test_optimal_cuts_match_brute_force_minimum_cost(steps):
    positions = [0, *itertools.accumulate(step for step, _ in steps)]
    penalties = dict(zip(positions, [0, *(penalty for _, penalty in steps)]))

    def cost(cuts):
        return sum(
            10 - (b - a) + penalties[b] if b - a <= 10 else np.inf
            for a, b in itertools.pairwise(cuts)
        )

    candidates = (
        inner
        for count in range(len(steps))
        for inner in itertools.combinations(positions[1:-1], count)
    )
    optimal_cuts = find_optimal_cuts(positions, list(penalties.values()), 10)
    assert (optimal_cuts[0], optimal_cuts[-1]) == (0, positions[-1])
    assert cost(optimal_cuts) == min(
        cost([0, *inner, positions[-1]]) for inner in candidates
    )
