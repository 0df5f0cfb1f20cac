"""Simple, unoptimized reference implementations of the CSV and HTML readers, built on the standard library."""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import date, datetime
from html.parser import HTMLParser

from flightlake.schemas import HISTORY_PAGES
from tests.support.tables import read_stored_rows


@dataclass
class CsvFile:
    """A parsed CSV file: its record count, accepted records in file order, and violations."""

    file_id: int
    fetched_at: datetime
    records: int
    accepted: list[dict] = field(default_factory=list)
    violations: list[tuple] = field(default_factory=list)


@dataclass
class _Element:
    tag: str
    attributes: dict
    children: list = field(default_factory=list)

    def below(self, tag: str) -> Iterator[_Element]:
        for child in self.children:
            if isinstance(child, _Element):
                if child.tag == tag:
                    yield child
                yield from child.below(tag)

    def text(self) -> str:
        visible_children = [] if self.tag in ("script", "style") else self.children
        return "".join(
            child if isinstance(child, str) else child.text()
            for child in visible_children
        )


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open_elements = [_Element("document", {})]

    def handle_starttag(self, tag, attrs):
        element = _Element(tag, dict(reversed(attrs)))
        self.open_elements[-1].children.append(element)
        self.open_elements.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth
            for depth, element in enumerate(self.open_elements)
            if element.tag == tag
        ]
        if depths:
            del self.open_elements[depths[-1] :]

    def handle_data(self, data):
        self.open_elements[-1].children.append(data)


def extract_table_cells(html: str) -> list[list[str]] | None:
    """Parse the HTML into a full element tree and return the text of each history table cell."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    tables = [
        t
        for t in builder.open_elements[0].below("table")
        if t.attributes.get("id") == "tbl-datatable"
    ]
    body = next(tables[0].below("tbody"), None) if tables else None
    if body is None:
        return None
    rows = [
        row
        for row in body.below("tr")
        if "data-row" in (row.attributes.get("class") or "").split()
    ]
    return [[cell.text() for cell in row.below("td")] for row in rows]


def parse_scraped_rows(data_dir: str) -> list[dict]:
    """Return the flight rows from all pages, each with its page's ``fetched_at`` and a parsed ``flight_date``."""
    columns = [
        "date_text",
        "from_airport",
        "to_airport",
        "aircraft",
        "flight_time",
        "std",
        "atd",
        "sta",
        "status",
    ]
    rows = []
    for page in {
        page["page_id"]: page for page in read_stored_rows(data_dir, HISTORY_PAGES)
    }.values():
        for pos, cells in enumerate(extract_table_cells(page["html"] or "") or []):
            if len(cells) >= 12:
                row = {
                    "page_id": page["page_id"],
                    "pos": pos,
                    "flight_number": page["flight_number"].upper(),
                }
                row |= {
                    name: cell.strip()
                    for name, cell in zip(columns, cells[2:10] + cells[11:12])
                }
                row |= {
                    name: row[name].rpartition("(")[2].strip(")")
                    for name in ("from_airport", "to_airport")
                }
                rows.append(
                    row
                    | {
                        "fetched_at": page["fetched_at"],
                        "flight_date": _date(row["date_text"]),
                    }
                )
    return rows


def _date(text: str) -> date | None:
    try:
        return datetime.strptime(text, "%d %b %Y").date() if len(text) == 11 else None
    except ValueError:
        return None


def group_rows(rows: list[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups: dict[tuple, list[dict]] = {}
    for row in rows:
        groups.setdefault(tuple(row[key] for key in keys), []).append(row)
    return groups


def only(row: dict, *names: str) -> dict:
    return {name: row[name] for name in names}
