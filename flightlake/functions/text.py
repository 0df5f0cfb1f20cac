"""String cleaning for scraped table cells and codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, nullif, substring_index

from flightlake.functions import ColumnOrName, as_column

# All Unicode whitespace characters.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def is_filled(text: ColumnOrName) -> Column:
    """Check whether a string is neither null nor empty. Whitespace-only strings count as non-empty."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def empty_to_null(text: ColumnOrName) -> Column:
    return nullif(text, lit(""))


def strip_text(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace. ``trim`` would leave tabs, newlines and non-breaking spaces."""
    return btrim(text, lit(WHITESPACE))


def extract_parenthesized_code(text: ColumnOrName) -> Column:
    """Extract the code from a label like ``Town (QXA)``. Return the whole label if it has no parentheses."""
    return btrim(substring_index(text, "(", -1), lit(")"))
