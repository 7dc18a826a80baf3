"""Values from the statistics table of stored web pages.

Each page is parsed on the executors with the standard library's
``html.parser`` inside ``mapInPandas``; pages are independent, so the work
spreads over as many tasks as there are page partitions.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame

#: Row width (number of ``td`` cells) -> 1-based position of the value cell.
DEFAULT_CELL_INDEX = {6: 4, 7: 5}

_REMOVED = {"span", "sup"}


class _TableCells(HTMLParser):
    """Collects, for the first table carrying all wanted classes, each row's
    ``td`` cells as lists of text nodes (text inside removed tags dropped)."""

    def __init__(self, classes: Sequence[str]):
        super().__init__(convert_charrefs=True)
        self.classes = set(classes)
        self.state = "before"      # before -> inside -> done
        self.depth = 0             # table nesting inside the wanted table
        self.skip = 0              # open removed elements
        self.rows: list[list[list[str]]] = []
        self.row: list[list[str]] | None = None
        self.cell: list[str] | None = None

    def handle_starttag(self, tag, attrs):
        if self.state == "done":
            return
        if self.state == "before":
            if tag == "table":
                cls = dict(attrs).get("class") or ""
                if self.classes <= set(cls.split()):
                    self.state, self.depth = "inside", 1
            return
        if tag == "table":
            self.depth += 1
        elif self.depth == 1 and tag == "tr":
            self._close_row()  # HTML lets a row end without its end tag
            self.row = []
        elif self.depth == 1 and tag == "td" and self.row is not None:
            self.cell = []
            self.row.append(self.cell)
        elif self.depth == 1 and tag == "th":
            self.cell = None
        elif tag in _REMOVED:
            self.skip += 1

    def handle_endtag(self, tag):
        if self.state != "inside":
            return
        if tag == "table":
            self.depth -= 1
            if self.depth == 0:
                self._close_row()
                self.state = "done"
        elif self.depth == 1 and tag == "tr":
            self._close_row()
        elif self.depth == 1 and tag in ("td", "th"):
            self.cell = None
        elif tag in _REMOVED and self.skip:
            self.skip -= 1

    def _close_row(self):
        if self.row is not None:
            self.rows.append(self.row)
        self.row, self.cell, self.skip = None, None, 0

    def handle_data(self, data):
        if self.state == "inside" and self.cell is not None and not self.skip:
            self.cell.append(data)


def _clean(text: str) -> str:
    return text.replace(",", "").replace("\r", "").replace("\n", "").strip()


def page_values(html: str, classes: Sequence[str] = ("wikitable", "sortable"),
                cell_index: Mapping[int, int] = DEFAULT_CELL_INDEX) -> list[str]:
    """Value texts of one page, in document order (rows of other widths skipped)."""
    parser = _TableCells(classes)
    parser.feed(html or "")
    parser.close()
    out = []
    for row in parser.rows:
        pos = cell_index.get(len(row))
        if pos is None:
            continue
        nodes = row[pos - 1]
        value = _clean(nodes[0]) if nodes else ""
        if value:
            out.append(value)
    return out


def table_column(pages: DataFrame, page_id: str = "page_id", html: str = "html",
                 classes: Sequence[str] = ("wikitable", "sortable"),
                 cell_index: Mapping[int, int] = DEFAULT_CELL_INDEX) -> DataFrame:
    """One row per kept table row of each page: (page_id, row_no, value_text).

    The first table whose class attribute holds all ``classes`` is read;
    ``span`` and ``sup`` elements are removed with their content; rows whose
    ``td`` count is a key of ``cell_index`` give the first text node of the
    indexed cell, with commas and line breaks removed and white space trimmed.
    """
    classes, index = tuple(classes), dict(cell_index)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            ids, nos, vals = [], [], []
            for pid, text in zip(b[page_id], b[html]):
                for i, v in enumerate(page_values(text, classes, index), start=1):
                    ids.append(pid)
                    nos.append(i)
                    vals.append(v)
            yield pd.DataFrame({"page_id": pd.Series(ids, dtype="int64"),
                                "row_no": pd.Series(nos, dtype="int32"),
                                "value_text": pd.Series(vals, dtype="object")})

    return pages.select(page_id, html).mapInPandas(
        parse, "page_id bigint, row_no int, value_text string")
