"""Parse xlsx files into raw cells on Spark's Python workers.

This module handles only what Spark cannot: opening the archive and parsing its XML. Header matching, type
casting and file validation all happen downstream in DataFrame code.
"""

import io
import posixpath
import re
import zipfile
from collections.abc import Collection, Iterator
from functools import cached_property
from itertools import count, islice
from xml.etree import ElementTree
from xml.parsers import expat

import pyarrow as pa

# Spark reads stored blocks in batches of several thousand, so each block must stay small.
BLOCK_ROWS = 64
# Parsing a whole XML part at once is fastest, but the tree uses many times the part's size in memory.
WHOLE_PART_BYTES = 4 << 20

# Maps a cell's `t` attribute to its value type.
_CELL_KINDS = {
    "n": "number",
    "s": "text",
    "str": "text",
    "inlineStr": "text",
    "b": "boolean",
    "d": "date",
    "e": "error",
}
_BAD_CELL = ("error", "#VALUE!")
# Characters that XML cannot represent are escaped like _x000D_. Skip surrogates, which are not valid on their own.
_ESCAPED_CHARACTER = re.compile(r"_x(?![dD][89a-fA-F])([0-9a-fA-F]{4})_")

_CELLS = pa.list_(pa.struct([("kind", pa.string()), ("text", pa.string())]))
BLOCK_SCHEMA = pa.schema(
    [
        ("file_name", pa.string()),
        ("received_at", pa.timestamp("us", tz="UTC")),
        ("error", pa.string()),
        ("sheet_names", pa.list_(pa.string())),
        ("counts_from_1904", pa.bool_()),
        ("sheet_name", pa.string()),
        ("block", pa.int32()),
        ("header", _CELLS),
        ("rows", pa.list_(pa.struct([("sheet_row", pa.int32()), ("cells", _CELLS)]))),
    ]
)


class _ColumnIndexes(dict):
    """Memoized mapping from column letters to zero-based indexes. Invalid letters map to -1."""

    def __missing__(self, letters: str) -> int:
        if not re.fullmatch("[A-Z]{1,3}", letters):
            return -1
        self[letters] = (
            sum(
                (ord(letter) - ord("A") + 1) * 26**power
                for power, letter in enumerate(letters[::-1])
            )
            - 1
        )
        return self[letters]


class _Workbook:
    """An open xlsx archive."""

    def __init__(self, content: bytes):
        self.archive = zipfile.ZipFile(io.BytesIO(content))
        (workbook_part,) = (
            part
            for rel_type, part in self._links("").values()
            if rel_type == "officeDocument"
        )
        relationships = self._links(workbook_part)
        root = ElementTree.fromstring(self.archive.read(workbook_part))
        if not root.tag.endswith("workbook"):
            raise ValueError("The document is not a workbook")
        self.namespace = root.tag.removesuffix("workbook")
        self.counts_from_1904 = any(
            properties.get("date1904") in ("1", "true")
            for properties in root.iter(f"{self.namespace}workbookPr")
        )
        self.sheet_parts = {}
        for sheet in root.iter(f"{self.namespace}sheet"):
            (rel_id,) = (
                value for attribute, value in sheet.items() if attribute.endswith("}id")
            )
            self.sheet_parts[sheet.attrib["name"]] = relationships[rel_id][1]
        self.shared_parts = [
            part
            for rel_type, part in relationships.values()
            if rel_type == "sharedStrings"
        ]
        for part in self.shared_parts:
            self.require_intact(part)
        self.column_indexes = _ColumnIndexes()

    @cached_property
    def shared_text(self) -> dict[int, str]:
        """The shared strings table, keyed by index."""
        items = (
            item for part in self.shared_parts for item in self._elements(part, "si")
        )
        return dict(enumerate(map(self._text, items)))

    def _links(self, part: str) -> dict[str, tuple[str, str]]:
        """Return the (type, target path) of each relationship of `part`, keyed by relationship ID."""
        directory, name = posixpath.split(part)
        relationships = ElementTree.fromstring(
            self.archive.read(posixpath.join(directory, "_rels", f"{name}.rels"))
        )
        return {
            rel.attrib["Id"]: (
                posixpath.basename(rel.attrib["Type"]),
                posixpath.normpath(
                    posixpath.join(directory, rel.attrib["Target"])
                ).lstrip("/"),
            )
            for rel in relationships
        }

    def _elements(
        self, part: str, name: str, lazily: bool = False
    ) -> Iterator[ElementTree.Element]:
        tag = self.namespace + name
        if not lazily and self.archive.getinfo(part).file_size <= WHOLE_PART_BYTES:
            yield from ElementTree.fromstring(self.archive.read(part)).iter(tag)
            return
        parser, chunk = ElementTree.XMLPullParser(), True
        with self.archive.open(part) as stream:
            while chunk:
                if chunk := stream.read(1024):
                    parser.feed(chunk)
                else:
                    parser.close()
                for _, element in parser.read_events():
                    if element.tag == tag:
                        yield element
                        element.clear()

    def _text(self, item: ElementTree.Element) -> str:
        """Return an item's plain text or concatenated rich text runs, excluding phonetic hints."""
        text_tag = self.namespace + "t"
        text = item.findtext(text_tag, "")
        for run in item.findall(self.namespace + "r"):
            text += run.findtext(text_tag, "")
        return (
            _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
            if "_x" in text
            else text
        )

    def rows(self, part: str, lazily: bool = False) -> Iterator[tuple[int, list]]:
        """Yield (row number, cells) for each non-empty row. Empty cells are None.

        Invalid rows or cells never make a file unreadable. An invalid address falls back to the next position,
        and a cell with an invalid type or shared string index becomes an error cell.
        """
        cell_tag, value_tag, inline_tag = (
            self.namespace + name for name in ("c", "v", "is")
        )
        row_number = 0
        for row in self._elements(part, "row", lazily):
            row_ref = row.get("r", "")
            row_number = (
                int(row_ref)
                if re.fullmatch("0*[1-9][0-9]{0,8}", row_ref)
                else row_number + 1
            )
            cells_by_index, column_index = {}, -1
            for cell in row.findall(cell_tag):
                cell_ref = cell.get("r", "")
                cell_type = cell.get("t", "n")
                text = cell.findtext(value_tag)
                parsed_index = self.column_indexes[cell_ref.rstrip("0123456789")]
                column_index = parsed_index if parsed_index >= 0 else column_index + 1
                try:
                    if cell_type == "s" and text:
                        text = self.shared_text[int(text)]
                    elif cell_type == "inlineStr":
                        text = "".join(map(self._text, cell.findall(inline_tag)))
                    if text:
                        cells_by_index[column_index] = (_CELL_KINDS[cell_type], text)
                except (KeyError, ValueError):
                    cells_by_index[column_index] = _BAD_CELL
            if cells_by_index:
                yield row_number, list(
                    map(cells_by_index.get, range(max(cells_by_index) + 1))
                )

    def require_intact(self, part: str) -> None:
        """Raise unless a part is complete, well-formed XML. This is far cheaper than reading its cells."""
        with self.archive.open(part) as stream:
            expat.ParserCreate(namespace_separator="}").ParseFile(stream)


def unpack(
    content: bytes, wanted: Collection[str] | None = None, headers_only: bool = False
) -> Iterator[dict]:
    """Yield a file metadata record, then the blocks of the `wanted` sheets (None means all).

    Regardless of `wanted`, raises if and only if the archive, a sheet's XML or the shared strings XML is corrupt.
    """
    workbook = _Workbook(content)
    metadata = {
        "sheet_names": list(workbook.sheet_parts),
        "counts_from_1904": workbook.counts_from_1904,
    }
    yield metadata
    for name, part in workbook.sheet_parts.items():
        is_requested = wanted is None or name in wanted
        if headers_only or not is_requested:
            workbook.require_intact(part)
        if is_requested:
            rows = (
                islice(workbook.rows(part, lazily=True), 1)
                if headers_only
                else workbook.rows(part)
            )
            yield from (
                {**metadata, "sheet_name": name, **block}
                for block in _split_into_blocks(rows)
            )


def _split_into_blocks(rows: Iterator[tuple[int, list]]) -> Iterator[dict]:
    """Split a sheet into blocks that each include its header. An empty sheet still yields one block."""
    data_rows = list(islice(rows, BLOCK_ROWS))
    header = data_rows.pop(0)[1] if data_rows and data_rows[0][0] == 1 else []
    for block_index in count():
        yield {"block": block_index, "header": header, "rows": data_rows}
        if not (data_rows := list(islice(rows, BLOCK_ROWS))):
            return


def _to_record_batches(
    records: Iterator[dict], file_metadata: dict
) -> list[pa.RecordBatch]:
    """Convert all of a file's records to Arrow in small chunks, since Arrow uses far less memory than Python."""
    batches = []
    while chunk := [record | file_metadata for record in islice(records, 128)]:
        batches.append(pa.RecordBatch.from_pylist(chunk, BLOCK_SCHEMA))
    return batches


def unpack_batches(
    batches: Iterator[pa.RecordBatch],
    wanted: Collection[str] | None,
    headers_only: bool,
) -> Iterator[pa.RecordBatch]:
    """Parse batches of (file_name, received_at, content) into batches matching `BLOCK_SCHEMA`.

    Blocks are buffered until the whole file is parsed, so a corrupt file yields only an error record.
    """
    for batch in batches:
        for file_name, received_at, content in zip(*batch.columns):
            file_metadata = {
                "file_name": file_name.as_py(),
                "received_at": received_at.value,
            }
            try:
                file_batches = _to_record_batches(
                    unpack(content.as_py(), wanted, headers_only), file_metadata
                )
            except MemoryError:
                raise
            except Exception as error:
                # Non-xlsx or corrupt content can fail at any layer, from decompression to relationship lookup.
                file_batches = _to_record_batches(
                    iter([{"error": f"{type(error).__name__}: {error}"}]), file_metadata
                )
            yield from file_batches
