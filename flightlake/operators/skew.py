"""Skew-aware joins that balance work across tasks, even if one key holds many of the rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from flightlake.operators.sizes import UNKNOWN_BYTES, fits_broadcast, get_source_sizes
from flightlake.operators.staging import materialize_with_metrics
from flightlake.session import task_count

# A key is hot if its row count exceeds both this minimum and a quarter of the average rows per task.
MIN_HOT_ROWS = 10_000
_SPLITS_PER_TASK = 4
# Maximum total size of a replicated dimension, as a fraction of the table it is joined to.
COPIES_BUDGET = 0.25


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: str = "id",
) -> DataFrame:
    """Join a large table to a lookup that has one row per key, with the key's row count in ``matches``.

    The lookup is materialized, so Spark knows its size and broadcasts it if it is small. The rows of a hot key are
    distributed over as many salts as needed by a hash of ``spread_by``, and only that key's lookup row is
    replicated. Include null keys in the lookup: they match nothing, but would still skew a single task.
    """
    lookup, hot_keys = _stage_key_counts(lookup, keys)
    return _join_with_salts(
        df, lookup.drop("matches"), keys, how, hot_keys, [spread_by]
    )


def balanced_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join a large table of distinct rows to one that may have duplicate or missing keys.

    Counting the keys takes one more pass over ``left`` than :func:`salted_join`. In return, unmatched hot keys are
    salted too; their rows would otherwise be sorted by a single task only to be discarded.
    """
    _, hot_keys = _stage_key_counts(
        left.groupBy(*keys).agg(count("*").alias("matches")), keys
    )
    return _join_with_salts(left, right, keys, how, hot_keys, left.columns)


def join_dimension(df: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Left-join a large table to a smaller dimension, without an extra pass to detect hot keys.

    Uses a plain join if Spark can broadcast the dimension. A larger dimension is replicated across several salts, and
    all rows are salted by a hash of ``id``, or of all columns if there is no ``id``. For any one key, including null, a
    task then receives at most about four times the dimension's size, or else an even share of the rows. Streaming
    DataFrames and tables of unknown size use a plain join.
    """
    num_salts = (
        1
        if df.isStreaming or fits_broadcast(dimension)
        else _max_replication_factor(df, dimension)
    )
    if num_salts < 2:
        return df.join(dimension, key, "left")
    salted = df.withColumn(
        "_salt",
        pmod(xxhash64(*(["id"] if "id" in df.columns else df.columns)), num_salts),
    )
    replicated = dimension.withColumn(
        "_salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    return salted.join(replicated, [key, "_salt"], "left").drop("_salt")


def make_fan_out_joiner(
    links: DataFrame, keys: Sequence[str], how: str = "inner"
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that inner- or left-joins a table to distinct ``links``, whose keys may have a high fan-out.

    Uses a plain join if Spark can broadcast the links. Otherwise their keys are counted once for all joins: a hot key's
    links are salted, and each row with that key is replicated per salt. A left join may therefore return such a row as
    unmatched in addition to its matches. The join keys must have the same types on both sides.
    """
    hot_keys, swapped_how = None, {"inner": "inner", "left": "right"}[how]
    if not fits_broadcast(links):
        _, hot_keys = _stage_key_counts(
            links.groupBy(*keys).agg(count("*").alias("matches")), keys
        )
    if hot_keys is None:
        return lambda df: df.join(links, list(keys), how)

    def join_links(df: DataFrame) -> DataFrame:
        if df.select(*keys).dtypes != links.select(*keys).dtypes:
            raise TypeError(
                f"The types of {', '.join(keys)} differ between the sides, and so would their hashes."
            )
        return _join_with_salts(links, df, keys, swapped_how, hot_keys, links.columns)

    return join_links


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a table to an aggregate on the same keys so that adaptive query execution can split skewed partitions.

    Spark would reuse the aggregate's shuffle for the join, and cannot split a partition that also feeds an
    aggregate. Rebalancing ``agg_df`` gives the join its own shuffle.
    """
    return df.join(agg_df.hint("rebalance"), list(keys), how)


def _max_replication_factor(df: DataFrame, dimension: DataFrame) -> int:
    max_bytes = max(
        (size for size in get_source_sizes(df) if size < UNKNOWN_BYTES), default=0
    )
    return min(
        int(COPIES_BUDGET * max_bytes / max(sum(get_source_sizes(dimension)), 1)),
        task_count(df.sparkSession),
    )


def _stage_key_counts(
    key_counts: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Materialize per-key ``matches`` counts and return them with the hot keys' hashes and salt counts, if any."""
    key_counts, metrics = materialize_with_metrics(
        key_counts, total=F.sum("matches"), most=F.max("matches")
    )
    threshold = max(
        (metrics["total"] or 0)
        // (_SPLITS_PER_TASK * task_count(key_counts.sparkSession)),
        MIN_HOT_ROWS,
    )
    if (metrics["most"] or 0) <= threshold:
        return key_counts, None
    hot_groups = key_counts.filter(col("matches") > threshold).groupBy(
        xxhash64(*keys).alias("_hot_hash")
    )
    return key_counts, hot_groups.agg(
        ceil(F.max("matches") / threshold).alias("_salts")
    )


def _join_with_salts(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_keys: DataFrame | None,
    spread_by: list[str],
) -> DataFrame:
    if hot_keys is None:
        return left.join(right, list(keys), how)
    num_salts = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        # Safe to broadcast: each hot key exceeds the row threshold, so there are at most four per task.
        flagged = df.join(
            broadcast(hot_keys), xxhash64(*keys) == col("_hot_hash"), "left"
        )
        return flagged.withColumn("_salt", salt).drop("_hot_hash", "_salts")

    salted = add_salt(left, pmod(xxhash64(*spread_by), num_salts))
    replicated = add_salt(right, explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
