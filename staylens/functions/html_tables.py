"""Reading the file tables of a stored data index page.

The page lists, per city, a table whose class is
``table table-hover table-striped <city>``; its body rows are
``compile date | city | <a href=URL>file name</a> | description``.
Built-in ``xpath`` needs well-formed XML, which these pages are not, so the
rows are read with the standard library's HTML parser inside
``mapInPandas``: one page at a time, on the executors, returning flat rows.
Everything after that (date parsing, filtering, ranking) is native Spark.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser
from typing import Iterator

import pandas as pd
from pyspark import cloudpickle

# The class prefix of a city's file table; the rest of the class is the city.
CITY_TABLE_PREFIX = "table table-hover table-striped "

ROW_SCHEMA = ("page_id long, fetched_at timestamp, table_pos int, table_class string, "
              "row_pos int, first_cell string, href string, file string")


class _TableRows(HTMLParser):
    """Collect (table position, class, row position, cells, first link) for every tbody row.

    Each table also gives one row at position -1 without cells, so a table
    with an empty body is known too.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.rows: list[tuple] = []
        self._tables: list[dict] = []
        self._n_tables = 0
        self._cell: list[str] | None = None
        self._cells: list[tuple[str, str | None]] | None = None
        self._href: str | None = None

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self._tables.append({"pos": self._n_tables, "class": dict(attrs).get("class"),
                                 "in_body": False, "rows": 0})
            self.rows.append((self._n_tables, dict(attrs).get("class"), -1, None, None, None))
            self._n_tables += 1
        elif not self._tables:
            return
        elif tag == "tbody":
            self._tables[-1]["in_body"] = True
        elif tag == "tr" and self._tables[-1]["in_body"]:
            self._cells = []
        elif tag in ("td", "th") and self._cells is not None:
            self._cell, self._href = [], None
        elif tag == "a" and self._cell is not None and self._href is None:
            self._href = dict(attrs).get("href")

    def handle_endtag(self, tag):
        if tag in ("td", "th") and self._cell is not None and self._cells is not None:
            self._cells.append(("".join(self._cell), self._href))
            self._cell, self._href = None, None
        elif tag == "tr" and self._cells is not None and self._tables:
            table = self._tables[-1]
            cells = self._cells
            first = cells[0][0] if cells else None
            third = cells[2] if len(cells) >= 3 else (None, None)
            self.rows.append((table["pos"], table["class"], table["rows"], first, third[1], third[0]))
            table["rows"] += 1
            self._cells = None
        elif tag == "tbody" and self._tables:
            self._tables[-1]["in_body"] = False
        elif tag == "table" and self._tables:
            self._tables.pop()

    def handle_data(self, data):
        if self._cell is not None:
            self._cell.append(data)


def table_rows(html: str | None) -> list[tuple]:
    """Every table and tbody row of one page, malformed ones included."""
    if not html:
        return []
    parser = _TableRows()
    parser.feed(html)
    parser.close()
    return parser.rows


# Ship this module's code with the function itself, so executors need
# nothing of this package installed to parse pages.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def page_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """mapInPandas body: pages (page_id, fetched_at, html) to one row per table body row."""
    columns = ["page_id", "fetched_at", "table_pos", "table_class", "row_pos",
               "first_cell", "href", "file"]
    for batch in batches:
        out = []
        for page_id, fetched_at, html in zip(batch["page_id"], batch["fetched_at"], batch["html"]):
            for row in table_rows(html):
                out.append((page_id, fetched_at) + row)
        frame = pd.DataFrame(out, columns=columns)
        frame["fetched_at"] = pd.to_datetime(frame["fetched_at"])
        yield frame.astype({"page_id": "int64", "table_pos": "int32", "row_pos": "int32"})
