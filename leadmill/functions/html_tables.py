"""Parse HTML tables at any nesting depth, with or without end tags.

Spark splits the page at its tags and decodes the text between them. Finding the end of every element
takes a stack-based pass, which array functions cannot do in linear time, so that step runs in Python.
As in a browser, an unclosed cell ends at the next cell of its table, and an unclosed row at the next row or section.
"""

import sys
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadmill.functions.evaluation import with_pushdown_barrier
from leadmill.functions.markup import Tag, extract_compact_text, tag_name, split_at_tags
from leadmill.functions.text import null_to_empty

# Pickle this module by value so the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Buffered cells are flushed at roughly this size, regardless of page size.
CHARS_PER_BATCH = 4 << 20
_CHARS_PER_CELL = 64

_KINDS = {"tr": "row", "td": "cell", "th": "cell", "a": "link"}

# Maps each table tag to the elements that its start tag implicitly closes.
_CELLS = ("td", "th")
_SECTIONS = ("thead", "tbody", "tfoot")
_IMPLIED_ENDS = {
    **dict.fromkeys(_CELLS, _CELLS),
    "tr": ("tr", *_CELLS),
    **dict.fromkeys(_SECTIONS, (*_SECTIONS, "tr", *_CELLS)),
}


def outline(html: Column, table: Tag) -> Column:
    """Build the `outline` column for `select`: each tag's name, the text after it and whether it matches `table`."""

    def parse_piece(piece: Column) -> Column:
        text = F.when(F.instr(piece, ">") == F.length(piece), "").otherwise(
            extract_compact_text(piece)
        )
        return F.struct(tag_name(piece), text, piece.rlike(rf"\A<{table.start}"))

    return with_pushdown_barrier(
        outline=F.transform(split_at_tags(null_to_empty(html)), parse_piece)
    )


def extract_table_cells(outlines_df: DataFrame, key: str) -> DataFrame:
    """Return one row per table cell in each `outline`, with zero-based indices, its text and its first link's text."""
    cell_fields = StructType.fromDDL(
        "table_no INT, row_no INT, cell_no INT, cell_text STRING, link_text STRING"
    )
    schema = StructType([outlines_df.schema[key], *cell_fields])
    arrow_schema = to_arrow_schema(schema)

    def iter_cells(page: _ParsedPage) -> Iterator[tuple]:
        for table_no, table in enumerate(page.tables):
            for row_no, row in enumerate(page.inside(table, "row")):
                for cell_no, cell in enumerate(page.inside(row, "cell")):
                    yield table_no, row_no, cell_no, page.text(cell), page.text(
                        page.nth(cell, "link", 0)
                    )

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pages = (
            page
            for batch in batches
            for page in zip(batch[key].to_pylist(), _pages(batch["outline"]))
        )
        buffer, buffered_chars = [], 0
        for page_key, page in pages:
            for *indices, text, link_text in iter_cells(page):
                buffer.append((page_key, *indices, text, link_text))
                if (
                    buffered_chars := buffered_chars + len(text) + _CHARS_PER_CELL
                ) >= CHARS_PER_BATCH:
                    yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)
                    buffer, buffered_chars = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)

    return outlines_df.select(key, "outline").mapInArrow(extract_partition, schema)


def extract_column_link_texts(header_keywords: Sequence[str]) -> Column:
    """For each table in `outline`, return the first link's text from one cell of every row after the header.

    Uses the cell under the first header that contains one of the lowercase keywords. Falls back to
    the second cell, since lists often start with a rank, and then to the row's only cell.
    """

    def find_header_column(page: _ParsedPage, header_row: int) -> list[int]:
        searched_until = 0
        for column_index, cell in enumerate(page.inside(header_row, "cell")):
            # Skip nested cells: their text was already searched as part of the enclosing cell.
            if cell >= searched_until:
                text, searched_until = page.text(cell).lower(), page.stops[cell]
                if any(keyword in text for keyword in header_keywords):
                    return [column_index]
        return []

    def iter_link_texts(page: _ParsedPage) -> Iterator[list]:
        for table in page.tables:
            rows = page.inside(table, "row")
            column_indices = [*find_header_column(page, rows[0]), 1, 0] if rows else []
            cells = (
                next(
                    filter(
                        None, (page.nth(row, "cell", index) for index in column_indices)
                    ),
                    None,
                )
                for row in rows[1:]
            )
            yield [page.text(page.nth(cell, "link", 0)) for cell in cells if cell]

    def extract_batch(outlines: pa.Array) -> pa.Array:
        return pa.array(
            [list(iter_link_texts(page)) for page in _pages(outlines)],
            pa.list_(pa.list_(pa.string())),
        )

    return F.arrow_udf(extract_batch, "ARRAY<ARRAY<STRING>>")("outline")


class _ParsedPage:
    """A page's elements, each identified by the index of its start tag among all tags."""

    def __init__(
        self, names: list[str], texts: list[str], table_mask: list[bool]
    ) -> None:
        self.tables = [
            element for element, is_selected in enumerate(table_mask) if is_selected
        ]
        self.stops = [len(names)] * len(names)
        self._text = "".join(texts)
        self._offsets = list(accumulate(map(len, texts), initial=0))
        self._starts: dict[str, list[int]] = {kind: [] for kind in _KINDS.values()}
        stack = []
        open_by_name = defaultdict(lambda: [-1])

        def close_element(name: str, position: int) -> None:
            """Close the innermost `name` element and its descendants, but no cell, row or section of an outer table."""
            element = open_by_name[name][-1]
            if element > (open_by_name["table"][-1] if name in _IMPLIED_ENDS else -1):
                while stack and stack[-1] >= element:
                    self.stops[open_by_name[names[stack.pop()]].pop()] = position

        for position, name in enumerate(names):
            for implied_end in _IMPLIED_ENDS.get(name.removesuffix("/"), ()):
                close_element(implied_end, position)
            if kind := _KINDS.get(name.removesuffix("/")):
                self._starts[kind].append(position)
            if name.endswith("/"):
                self.stops[position] = position
            elif name.startswith("/"):
                close_element(name[1:], position)
            else:
                stack.append(position)
                open_by_name[name].append(position)

    def _range(self, element: int, kind: str) -> range:
        return range(
            bisect_left(self._starts[kind], element + 1),
            bisect_left(self._starts[kind], self.stops[element]),
        )

    def inside(self, element: int, kind: str) -> list[int]:
        return [self._starts[kind][index] for index in self._range(element, kind)]

    def nth(self, element: int, kind: str, n: int) -> int | None:
        indices = self._range(element, kind)
        return self._starts[kind][indices[n]] if n < len(indices) else None

    def text(self, element: int | None) -> str | None:
        return (
            None
            if element is None
            else self._text[self._offsets[element] : self._offsets[self.stops[element]]]
        )


def _pages(outlines: pa.Array) -> Iterator[_ParsedPage]:
    return (
        _ParsedPage(
            *(field.to_numpy(False).tolist() for field in tags.values.flatten())
        )
        for tags in outlines
    )
