"""Extract flight history table cells from HTML. Runs on executors, over Arrow batches of pages.

Spark's XML functions reject typical HTML. This parser matches a simple cell as a single token, reads attributes only
on ``table`` and ``tr`` tags and stops at the end of the target table body, which makes it several times faster than
a general-purpose parser.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from itertools import chain

import pyarrow as pa

# HTML id of the history table and CSS class of its flight rows.
TABLE_ID = "tbl-datatable"
ROW_CLASS = "data-row"

# Emit a batch after this many HTML characters, since cells take several times more memory as Python objects.
SLICE_CHARACTERS = 2**20

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_INLINE_TAG = re.compile(
    rf"</?(?:a|b|br|i|img|span)(?=[\s/>]){_ATTRIBUTES}>", re.IGNORECASE | re.ASCII
)
# In order: a cell with only text and inline tags, a comment, a script or style sheet, any other tag, a declaration.
_MARKUP = re.compile(
    rf"""<(?:
        td(?=[\s/>]){_ATTRIBUTES}>(?P<cell>(?:[^<]++|{_INLINE_TAG.pattern})*+)</td>
      | !--.*?(?:-->|\Z)
      | (?P<raw>script|style)(?=[\s/>]).*?(?:</(?P=raw)(?=[\s/>])[^>]*+>|\Z)
      | (?P<tag>/?[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)
      | [!?][^>]*+(?:>|\Z)
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)


def parse_history_rows(html: str) -> list[list[str]] | None:
    """Return the cell text for each flight row, or None if the table or its body is missing."""
    tags = _MARKUP.finditer(html)
    if not any(
        _get_tag_name(tag) == "table" and _get_attribute(tag, "id") == TABLE_ID
        for tag in tags
    ):
        return None
    table_depth = 1
    for tag in tags:
        name = _get_tag_name(tag)
        if name == "tbody":
            return _parse_body_rows(html, tag.end(), tags)
        table_depth += (name == "table") - (name == "/table")
        if not table_depth:
            break
    return None


def add_history_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the ``html`` column with parsed ``rows``, yielding small batches regardless of input batch size."""
    # Unlike a for loop, this releases the reference to each batch before reading the next.
    return chain.from_iterable(map(_parse_batch_slices, batches))


def _parse_batch_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    passthrough = batch.drop_columns("html")
    rows = []
    char_count = 0
    for end, page in enumerate(batch.column("html"), 1):
        html = page.as_py() or ""
        rows.append(parse_history_rows(html))
        char_count += len(html)
        if char_count >= SLICE_CHARACTERS or end == batch.num_rows:
            # Copy the slice, since a zero-copy view would keep the whole batch in memory.
            batch_slice = pa.concat_batches(
                [passthrough.slice(end - len(rows), len(rows))]
            )
            yield batch_slice.append_column(
                "rows", pa.array(rows, pa.list_(pa.list_(pa.string())))
            )
            rows, char_count = [], 0


def _parse_body_rows(
    html: str, start: int, tags: Iterator[re.Match]
) -> list[list[str]]:
    rows: list[list[list[str]]] = []
    open_rows: list[list[list[str]]] = []
    open_cells: list[list[str]] = []
    nesting_depth = 0
    for tag in tags:
        tag_start, tag_end = tag.span()
        if start < tag_start:
            for cell in open_cells:
                cell.append(unescape(html[start:tag_start]))
        start = tag_end
        cell_html = tag["cell"]
        match "td" if cell_html is not None else _get_tag_name(tag):
            case "td":
                del open_cells[nesting_depth:]
                open_cells.append([])
                for row in open_rows:
                    row.append(open_cells[-1])
                if cell_html is not None:
                    for cell in open_cells:
                        cell.extend(map(unescape, _INLINE_TAG.split(cell_html)))
                    open_cells.pop()
            case "/td":
                del open_cells[nesting_depth:]
            case "tr":
                del open_cells[nesting_depth:], open_rows[nesting_depth:]
                open_rows.append([])
                if ROW_CLASS in _get_attribute(tag, "class").split():
                    rows.append(open_rows[-1])
            case "/tr":
                del open_cells[nesting_depth:], open_rows[nesting_depth:]
            case "table":
                nesting_depth += 1
            case "/tbody" | "/table" if not nesting_depth:
                break
            case "/table":
                del open_cells[nesting_depth:], open_rows[nesting_depth:]
                nesting_depth -= 1
    return [["".join(cell) for cell in row] for row in rows]


def _get_tag_name(tag: re.Match) -> str:
    return (tag["tag"] or "").lower()


def _get_attribute(tag: re.Match, wanted: str) -> str:
    for name, *value_groups in _ATTRIBUTE.findall(tag["attributes"]):
        if name.lower() == wanted:
            return unescape("".join(value_groups))
    return ""
