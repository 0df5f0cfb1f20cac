"""Tests for deduplication of word n-grams and byte substrings."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from flightlake.llm import arrays, parcels, runs, suffix_dedup
from flightlake.llm.multikey_sort import sliding_uint64_view, multikey_quicksort


def random_texts(alphabet, num_docs, max_length):
    """Generate random texts over a small alphabet so that short repeats are frequent."""
    rng = random.Random(len(alphabet))
    return {
        doc_id: "".join(rng.choices(alphabet, k=rng.randrange(max_length)))
        for doc_id in range(num_docs)
    }


@pytest.fixture(params=["direct", "relayed and split"])
def route(request, monkeypatch):
    """Run with both a direct shuffle and the multi-stage shuffle normally used for very large corpora."""
    if request.param != "direct":
        for name, value in {
            "USUAL_DEPOTS": 1,
            "MAX_BUCKETS_PER_DEPOT": 5,
            "MAX_FAN_OUT": 3,
        }.items():
            monkeypatch.setattr(parcels, name, value)
        monkeypatch.setattr(suffix_dedup, "_SAMPLES_AT_ONCE", 200)


@given(st.lists(st.text("\0a\x7f", max_size=20).map(str.encode), max_size=30))
def test_multikey_quicksort_matches_builtin_sort(strings):
    offsets = arrays.lengths_to_offsets([len(string) for string in strings])
    view = sliding_uint64_view(np.frombuffer(b"".join(strings), np.uint8))
    ranks, lcp_bounds = multikey_quicksort(view, offsets[:-1], offsets[1:])
    assert ranks.tolist() == [sorted(strings).index(string) for string in strings]
    for i, string in enumerate(strings):
        others = strings[:i] + strings[i + 1 :]
        max_lcp = max(
            (
                n
                for n in range(len(string) + 1)
                for other in others
                if other[:n] == string[:n]
            ),
            default=0,
        )
        assert max_lcp <= lcp_bounds[i] <= max_lcp + 6


@given(
    st.lists(
        st.tuples(st.integers(-1, 1), st.integers(0, 20), st.integers(1, 6)),
        max_size=12,
    )
)
def test_merged_spans_preserve_coverage_and_are_not_adjacent(spans):
    doc_ids, starts, lengths = np.array(spans, np.int64).reshape(-1, 3).T
    merged = list(
        zip(
            *runs.merge_spans(
                {"doc_id": doc_ids, "start": starts, "end": starts + lengths}
            ).values()
        )
    )
    covered = {
        (doc_id, pos)
        for doc_id, start, length in spans
        for pos in range(start, start + length)
    }
    assert [
        (doc_id, pos) for doc_id, start, end in merged for pos in range(start, end)
    ] == sorted(covered)
    assert all((doc_id, end) not in covered for doc_id, _, end in merged)
