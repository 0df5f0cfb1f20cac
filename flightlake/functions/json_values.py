"""Type-aware access to JSON stored in ``variant`` columns.

API responses are inconsistent: objects in place of arrays, quoted numbers, and explicit nulls in place of missing
keys. A fixed ``from_json`` schema would coerce those differences away; variants preserve them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    exists,
    get,
    greatest,
    is_variant_null,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    rlike,
    schema_of_variant,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from flightlake.functions import ColumnOrName

_END_SENTINEL = "flightlake:end-of-body"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

# Limits of Spark's JSON parser: nesting depth, and the length in characters of a string, a key and a number.
MAX_DEPTH = 1000
MAX_TEXT_LENGTH = 20_000_000
MAX_KEY_LENGTH = 50_000
MAX_NUMBER_LENGTH = 1000


def parse_wrapped_json(text: ColumnOrName) -> Column:
    """Parse a string for use with :meth:`VariantPath.framed`. Return null unless it is exactly one JSON object.

    Spark's parser stops after the first value, so the input is wrapped in an array that ends with a sentinel.
    Any trailing content either makes the array invalid or shifts the sentinel's index.
    """
    parsed = try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')))

    def null_if_invalid(wrapper: Column) -> Column:
        return when(
            (VariantPath(wrapper, "$[1]").cast("string") == _END_SENTINEL)
            & VariantPath.framed(wrapper).is_object(),
            wrapper,
        )

    return get(transform(array(parsed), null_if_invalid), 0)


def exceeds_parser_limits(text: ColumnOrName) -> Column:
    """Check whether a string looks like a balanced JSON object but is too deep or long for :func:`parse_wrapped_json`."""
    without_strings = regexp_replace(text, _STRING_PATTERN, "")

    def update_depth(acc: Column, bracket: Column) -> Column:
        depth = acc[0] + when(bracket.isin("[", "{"), 1).otherwise(-1)
        return array(depth, greatest(acc[1], depth))

    def is_too_long(token: Column) -> Column:
        return length(token) > when(token.endswith(":"), MAX_KEY_LENGTH).otherwise(
            MAX_TEXT_LENGTH
        )

    def check_limits(acc: Column) -> Column:
        strings = regexp_extract_all(text, lit(rf"{_STRING_PATTERN}(?:\s*+:)?"), 0)
        too_long = exists(strings, is_too_long) | without_strings.rlike(
            rf"(?<![\d.])[\d.]{{{MAX_NUMBER_LENGTH + 1}}}"
        )
        return (acc[0] == 0) & ((acc[1] >= MAX_DEPTH) | too_long)

    exceeds_limits = aggregate(
        regexp_extract_all(without_strings, lit(r"[\[\]{}]"), 0),
        lit([0, 0]),
        update_depth,
        check_limits,
    )
    is_candidate = (length(text) > MAX_NUMBER_LENGTH) & rlike(
        text, lit(r"(?s)^\s*\{.*\}\s*\z")
    )
    return when(is_candidate, exceeds_limits).otherwise(False)


@dataclass(frozen=True, eq=False)
class VariantPath:
    """A JSON path into a variant column, such as ``VariantPath("record")["Names.Name"]``.

    Indexing only extends the path, because extracting a value from a variant copies the whole value. The
    ``as_`` methods return null if the value is missing or has a different type.
    """

    variant: ColumnOrName
    path: str = "$"

    @classmethod
    def framed(cls, variant: ColumnOrName) -> VariantPath:
        """Return the path to the object in the result of :func:`parse_wrapped_json`."""
        return cls(variant, "$[0]")

    def __getitem__(self, keys: str) -> VariantPath:
        return VariantPath(self.variant, f"{self.path}.{keys}")

    def cast(self, spark_type: str) -> Column:
        """Cast the value using Spark's lenient rules. Parts that cannot be cast become null."""
        return try_variant_get(self.variant, self.path, spark_type)

    def is_absent(self) -> Column:
        return isnull(self.cast("variant"))

    def is_null(self) -> Column:
        """Check whether the value is an explicit JSON null."""
        return is_variant_null(self.cast("variant"))

    def is_object(self) -> Column:
        return isnotnull(self.cast("struct<>"))

    def as_array(self) -> Column:
        return self.cast("array<variant>")

    def as_string(self) -> Column:
        return self._typed("STRING", "string")

    def as_code(self) -> Column:
        """Return a string or integer value as a string. Integers wider than 64 bits are parsed as decimals."""
        return self._typed(r"STRING|BIGINT|DECIMAL\((19|[23]\d),0\)", "string")

    def as_number(self) -> Column:
        return self._typed("BIGINT|DOUBLE|DECIMAL", "double")

    def as_int(self) -> Column:
        """Return the value as a 32-bit integer if it is written without a fractional part."""
        return self._typed("BIGINT", "int")

    def pluck(self, key: str) -> Column:
        """Extract the string at ``key`` from each array element, in order, with null where there is none."""
        return transform(
            self.cast(f"array<struct<`{key}`:variant>>"),
            lambda element: VariantPath(element[key]).as_string(),
        )

    def default_if_absent(self, keys: str, default: str) -> Column:
        """Return the string at dotted path ``keys``: ``default`` if a key is missing, null if one is a JSON null."""
        node, has_json_null = self, lit(False)
        for key in keys.split("."):
            node = node[key]
            has_json_null |= node.is_null()
        return when(~has_json_null, coalesce(node.cast("string"), lit(default)))

    def _typed(self, variant_types: str, spark_type: str) -> Column:
        type_matches = rlike(
            schema_of_variant(self.cast("variant")), lit(f"^(?:{variant_types})")
        )
        return when(type_matches, self.cast(spark_type))
