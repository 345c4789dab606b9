"""Read cell values from the first sheet of an XLSX workbook (ECMA-376)."""

import io
import posixpath
import re
from collections.abc import Callable, Container, Iterable, Iterator
from datetime import datetime
from string import ascii_uppercase, digits
from xml.etree.ElementTree import Element, TreeBuilder, XMLParser, fromstring
from zipfile import ZipFile

from lotledger.sources.cells import (
    SheetRow,
    format_serial_date,
    to_dense_row,
    is_date_format,
    format_number,
)

CellReader = Callable[[Element], str | None]

# Matches escaped control characters and underscores, such as _x000D_.
_ESCAPED_CHARACTER = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff])_")

_COLUMN_INDEX_BY_LETTER = {
    letter: column_idx for column_idx, letter in enumerate(ascii_uppercase)
}
_CHUNK_BYTES = 16 * 1024


def first_sheet(content: bytes) -> list[SheetRow]:
    """Return the index and cell values of each non-empty row in the first sheet. Raise if the workbook is corrupt."""
    with ZipFile(io.BytesIO(content)) as archive:
        workbook_part = dict(_read_relationships(archive, "").values())[
            "officeDocument"
        ]
        workbook = fromstring(archive.read(workbook_part))
        namespace = workbook.tag.removesuffix("workbook")
        relationships = _read_relationships(archive, workbook_part)
        parts = dict(relationships.values())

        rel_ids = (
            value
            for sheet in workbook.iter(f"{namespace}sheet")
            for key, value in sheet.items()
            if key[-3:] == "}id"
        )
        sheet_part = [
            part
            for rel_type, part in map(relationships.get, rel_ids)
            if rel_type == "worksheet"
        ][0]
        from_1904 = any(
            props.get("date1904") in ("1", "true")
            for props in workbook.iter(f"{namespace}workbookPr")
        )
        date_styles = (
            _find_date_styles(fromstring(archive.read(parts["styles"])), namespace)
            if "styles" in parts
            else ()
        )
        shared_items = (
            _iter_elements(archive, parts["sharedStrings"], f"{namespace}si")
            if "sharedStrings" in parts
            else ()
        )
        read_cell = _make_cell_reader(namespace, shared_items, date_styles, from_1904)
        return list(
            _iter_nonempty_rows(
                _iter_elements(archive, sheet_part, f"{namespace}row"), read_cell
            )
        )


def _iter_nonempty_rows(
    rows: Iterator[Element], read_cell: CellReader
) -> Iterator[SheetRow]:
    """Yield non-empty rows. A row or cell without an ``r`` attribute takes the position after the previous one."""
    row_idx = -1
    for row in rows:
        row_idx = int(row.get("r", row_idx + 2)) - 1
        cells, column_idx = {}, -1
        for cell in row:
            column_idx = (
                _parse_column_index(cell_ref)
                if (cell_ref := cell.get("r"))
                else column_idx + 1
            )
            if text := read_cell(cell):
                cells[column_idx] = text
        if cells:
            yield row_idx, to_dense_row(cells)


def _make_cell_reader(
    namespace: str,
    shared: Iterable[Element],
    date_styles: Container[str],
    from_1904: bool,
) -> CellReader:
    value_tag = f"{namespace}v"
    text_tag = f"{namespace}t"
    run_tag = f"{namespace}r"
    shared_strings = [_read_rich_text(item, text_tag, run_tag) for item in shared]

    def read_cell(cell: Element) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join([_read_rich_text(item, text_tag, run_tag) for item in cell])
        value = cell.findtext(value_tag)
        if not value or cell_type == "e":
            return None
        if cell_type == "n":
            if cell.get("s", "0") in date_styles:
                return format_serial_date(float(value), from_1904)
            # Integers that a double represents exactly need no reformatting, unless they have leading zeros.
            is_plain_integer = (
                value.isascii()
                and value.isdigit()
                and len(value) < 16
                and (value[0] != "0" or value == "0")
            )
            return value if is_plain_integer else format_number(float(value))
        if cell_type == "s":
            return shared_strings[int(value)]
        if cell_type == "d":
            return (
                datetime.fromisoformat(value)
                .replace(tzinfo=None)
                .isoformat(" ", "seconds")
            )
        return str(value == "1").upper() if cell_type == "b" else value

    return read_cell


def _read_relationships(archive: ZipFile, part: str) -> dict[str, tuple[str, str]]:
    """Return the type and target path of each relationship of ``part``, keyed by relationship ID."""
    folder, name = posixpath.split(part)
    return {
        rel.get("Id"): (
            posixpath.basename(rel.get("Type")),
            posixpath.normpath(posixpath.join(folder, rel.get("Target"))).lstrip("/"),
        )
        for rel in fromstring(
            archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
        )
    }


def _iter_elements(archive: ZipFile, part: str, tag: str) -> Iterator[Element]:
    """Stream the elements matching ``tag``, freeing each after use.

    Elements are extracted chunk by chunk, because ``iterparse`` would run Python code for every cell and value.
    """
    builder = TreeBuilder()
    document = builder.start("document", {})
    parser = XMLParser(target=builder)
    with archive.open(part) as xml:
        while chunk := xml.read(_CHUNK_BYTES):
            parser.feed(chunk)
            yield from _pop_completed_elements(document, tag)
    parser.close()
    yield from document.iter(tag)


def _pop_completed_elements(parent: Element, tag: str) -> Iterator[Element]:
    """Remove fully parsed subtrees and yield their ``tag`` elements. Only a last child can still be open."""
    while len(parent) and parent.tag != tag:
        for child in parent[:-1]:
            yield from child.iter(tag)
        del parent[:-1]
        parent = parent[0]


def _find_date_styles(styles: Element, namespace: str) -> set[str]:
    formats = styles.iterfind(f"{namespace}numFmts/{namespace}numFmt")
    format_codes = {
        int(entry.get("numFmtId")): entry.get("formatCode", "") for entry in formats
    }
    cell_styles = enumerate(styles.iterfind(f"{namespace}cellXfs/{namespace}xf"))
    return {
        str(index)
        for index, style in cell_styles
        if is_date_format(int(style.get("numFmtId", 0)), format_codes)
    }


def _read_rich_text(item: Element, text_tag: str, run_tag: str) -> str:
    """Concatenate a string item's plain text and rich text runs, excluding phonetic hints."""
    text = item.findtext(text_tag, "")
    for run in item.findall(run_tag):
        text += run.findtext(text_tag, "")
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _parse_column_index(cell_ref: str) -> int:
    """Return the 0-based column index of a cell reference such as ``AB12``."""
    letters = cell_ref.rstrip(digits)
    if letters in _COLUMN_INDEX_BY_LETTER:
        return _COLUMN_INDEX_BY_LETTER[letters]
    column_number = 0
    for letter in letters:
        column_number = column_number * 26 + ord(letter) - ord("A") + 1
    return column_number - 1
