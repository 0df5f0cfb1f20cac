"""Functions for parsing and building request URLs. API keys are never stored in a column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, concat_ws, get, lit, regexp_extract, try_add

from flightlake.functions import ColumnOrName
from flightlake.functions.json_values import VariantPath
from flightlake.functions.numbers import extract_number
from flightlake.functions.text import empty_to_null

# Capture groups: the prefix up to the value of the first "offset" parameter, that value, and the suffix.
_OFFSET_PARAM_PATTERN = r"(?s)^([^?#]*\?(?:[^#]*?&)??offset=)([^&#]*)(.*)"


def extract_url_offset(url: ColumnOrName) -> Column:
    """Extract the first ``offset`` query parameter as an integer, or null."""
    return extract_number(url, _OFFSET_PARAM_PATTERN, 2)


def advance_offset(url: ColumnOrName, step: int) -> Column:
    """Increment the URL's ``offset`` parameter by ``step``. Return null if it has no offset."""
    prefix = regexp_extract(url, _OFFSET_PARAM_PATTERN, 1)
    suffix = regexp_extract(url, _OFFSET_PARAM_PATTERN, 3)
    return concat(
        prefix, try_add(extract_url_offset(url), lit(step)).cast("string"), suffix
    )


def next_link(links: VariantPath) -> Column:
    """Return the URL of the first ``next`` entry in an array of pagination links, or null if there is none."""
    entries = links.cast("array<struct<`@Rel`:string,`@Href`:variant>>")
    next_entry = get(F.filter(entries, lambda link: link["@Rel"] == "next"), 0)
    return empty_to_null(VariantPath(next_entry["@Href"]).as_string())


def build_request_path(*segments: ColumnOrName) -> Column:
    """Join string columns into a path like ``/a/b/c``, without URL encoding."""
    return concat_ws("/", lit(""), *segments)
