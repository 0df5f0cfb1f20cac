"""Tests for warehouse reads: querying tables by name in SQL, and data skipping for lookups."""

import pyarrow.parquet as pq
import pytest
from flightlake.schemas import COUNTRIES
from flightlake.sources.catalog import register_views


def test_register_views_raises_for_missing_table(warehouse):
    with pytest.raises(ValueError, match="no table countries"):
        register_views(warehouse, [COUNTRIES])
