"""Builders for synthetic XLSX and XLS workbooks, and a naive reference parser for testing the production reader."""

import html
import io
import re
import zipfile
from datetime import datetime, timedelta
from struct import pack

from lotledger.rules import MISSING_TOKENS
from lotledger.schema import FIELDS

# Sentinel for an error cell such as #DIV/0!.
ERROR = object()

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_END, _FREE = 0xFFFFFFFE, 0xFFFFFFFF


def zipped_workbook(rows, from_1904=False, inline=False):
    """Build an XLSX workbook whose first sheet holds ``rows`` of text, numbers, datetimes, ``ERROR`` and ``None``."""
    shared_strings, xml = [], ""
    for row_idx, row in enumerate(rows):
        xml += f'<row r="{row_idx + 1}">' if row else ""
        for col_idx, value in enumerate(row):
            cell_ref = f"{'A' * (col_idx // 26)}{chr(65 + col_idx % 26)}{row_idx + 1}"
            if isinstance(value, str):
                text = f'<t xml:space="preserve">{html.escape(value).replace(chr(13), "&#13;")}</t>'
                shared_strings.append(f"<si>{text}</si>")
                body = (
                    f't="inlineStr"><is>{text}</is>'
                    if inline
                    else f't="s"><v>{len(shared_strings) - 1}</v>'
                )
                xml += f'<c r="{cell_ref}" {body}</c>'
            elif isinstance(value, datetime):
                xml += f'<c r="{cell_ref}" s="{1 + row_idx % 2}"><v>{_to_excel_serial_date(value, from_1904)!r}</v></c>'
            elif value is ERROR:
                xml += f'<c r="{cell_ref}" t="e"><f>1/0</f><v>#DIV/0!</v></c>'
            elif value is not None:
                xml += f'<c r="{cell_ref}" s="3"><v>{value!r}</v></c>'
        xml += "</row>" if row else ""
    return build_xlsx_from_xml(
        xml, "" if inline else "".join(shared_strings), from_1904
    )


def build_xlsx_from_xml(rows_xml, strings_xml="", from_1904=False):
    """Build an XLSX workbook from raw row XML. The second sheet is stored first, and readers should ignore it."""

    def build_relationships_xml(*targets):
        relationships = "".join(
            f'<Relationship Id="rId{idx}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for idx, (rel_type, target) in enumerate(targets)
        )
        return f"<Relationships>{relationships}</Relationships>"

    parts = {
        "_rels/.rels": build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("styles", "styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><workbookPr date1904="{int(from_1904)}"/>'
            '<sheets><sheet name="Sales" r:id="rId1"/><sheet name="Notes" r:id="rId0"/></sheets></workbook>'
        ),
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><row><c><v>7</v></c></row></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{strings_xml}</sst>',
        "xl/styles.xml": (
            f'<styleSheet xmlns="{_SPREADSHEET_NS}"><numFmts><numFmt numFmtId="164" formatCode="[$-409]mm/dd/yyyy"/>'
            '<numFmt numFmtId="165" formatCode="[Red]#,##0 &quot;dollars&quot;"/></numFmts>'
            '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
            "</styleSheet>"
        ),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def record(record_type, data=b""):
    return pack("<2H", record_type, len(data)) + data


def binary_workbook(rows, from_1904=False, record_size=8224, more_records=b""):
    """Build an XLS (BIFF8) workbook from ``rows``. A small ``record_size`` splits strings across CONTINUE records."""
    shared_strings, sheet = [], b""
    for row_idx, row in enumerate(rows):
        for col_idx, value in enumerate(row):
            if isinstance(value, str):
                sheet += record(
                    0xFD, pack("<3HI", row_idx, col_idx, 0, len(shared_strings))
                )
                shared_strings.append(value)
            elif isinstance(value, datetime):
                sheet += record(
                    0x203,
                    pack(
                        "<3Hd",
                        row_idx,
                        col_idx,
                        1 + row_idx % 2,
                        _to_excel_serial_date(value, from_1904),
                    ),
                )
            elif value is ERROR:
                sheet += record(0x205, pack("<3H2B", row_idx, col_idx, 0, 7, 1))
            elif isinstance(value, int) and abs(value) < 2**29:
                sheet += record(
                    0x27E, pack("<3Hi", row_idx, col_idx, 0, value << 2 | 2)
                )
            elif value is not None:
                sheet += record(0x203, pack("<3Hd", row_idx, col_idx, 0, value))

    bof = record(0x809, pack("<2H12x", 0x600, 5))
    eof = record(0x0A)
    workbook_globals = (
        bof
        + record(0x22, pack("<H", from_1904))
        + record(0x41E, pack("<2HB", 164, 5, 0) + b"d/m/y")
    )
    workbook_globals += b"".join(
        record(0xE0, pack("<2H16x", 0, format_id)) for format_id in (0, 14, 164)
    )
    workbook_globals += _build_shared_string_table(shared_strings, record_size)
    workbook_globals += (
        record(0x85, pack("<I4B", len(workbook_globals) + 17, 0, 0, 1, 0) + b"S") + eof
    )
    return _build_compound_file(workbook_globals + bof + sheet + more_records + eof)


def _build_shared_string_table(strings, record_size):
    chunks = [pack("<2I", len(strings), len(strings))]
    for text in strings:
        is_utf16 = not text.isascii()
        data = text.encode("utf-16-le" if is_utf16 else "ascii")
        if len(chunks[-1]) + 5 > record_size:
            chunks.append(b"")
        chunks[-1] += pack("<HB", len(data) >> is_utf16, is_utf16)
        for offset in range(0, len(data), 1 + is_utf16):
            if len(chunks[-1]) + 2 > record_size:
                chunks.append(bytes([is_utf16]))
            chunks[-1] += data[offset : offset + 1 + is_utf16]
    return b"".join(
        record(0x3C if idx else 0xFC, chunk) for idx, chunk in enumerate(chunks)
    )


def _build_compound_file(stream):
    """Wrap ``stream`` in an OLE2 compound file. The format requires the mini stream for data under 4096 bytes."""
    use_mini_stream, sectors, fat = len(stream) < 4096, b"", []

    def append_sectors(data):
        nonlocal sectors
        start_sector, sector_count = len(fat), -(-len(data) // 512)
        fat.extend([*range(start_sector + 1, start_sector + sector_count), _END])
        sectors += data.ljust(sector_count * 512, b"\0")
        return start_sector

    def pack_directory_entry(name, entry_type, start_sector, size):
        return pack(
            "<64sHB49x2I4x",
            name.encode("utf-16-le"),
            2 * len(name) + 2,
            entry_type,
            start_sector,
            size,
        )

    stream_start = append_sectors(stream)
    mini_fat = [*range(1, -(-len(stream) // 64)), _END]
    mini_fat_start = (
        append_sectors(pack(f"<{len(mini_fat)}I", *mini_fat))
        if use_mini_stream
        else _END
    )
    root_entry = pack_directory_entry(
        "Root Entry",
        5,
        *((stream_start, len(stream)) if use_mini_stream else (_END, 0)),
    )
    directory_start = append_sectors(
        root_entry + pack_directory_entry("Workbook", 2, stream_start, len(stream))
    )

    fat_sectors = list(range(len(fat), len(fat) + len(fat) // 128 + 1))
    fat += [_FREE] * (128 * len(fat_sectors) - len(fat))
    header = bytes.fromhex("d0cf11e0a1b11ae1") + pack("<16x5H10x", 62, 3, 0xFFFE, 9, 6)
    header += pack(
        "<8I",
        len(fat_sectors),
        directory_start,
        0,
        4096,
        mini_fat_start,
        use_mini_stream,
        _END,
        0,
    )
    header += pack(f"<{len(fat_sectors)}I", *fat_sectors)
    return header.ljust(512, b"\xff") + sectors + pack(f"<{len(fat)}I", *fat)


def _to_excel_serial_date(timestamp, from_1904):
    return (
        timestamp - (datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30))
    ) / timedelta(days=1)


def naive_parse_xlsx_rows(content):
    """Parse the rows of an XLSX workbook from the test tables using regexes. Return ``None`` if it is unreadable."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts = {name: archive.read(name).decode() for name in archive.namelist()}

    def extract_text(xml):
        return html.unescape(re.sub("<f>.*?</f>|<[^>]*>", "", xml))

    workbook_xml = parts["xl/workbook.xml"]
    rel_id = re.search('r:id="(.*?)"', workbook_xml)[1]
    sheet_xml = parts[
        "xl/"
        + re.search(
            f'Id="{rel_id}"[^>]*Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"]
        )[1]
    ]
    shared_strings = [
        extract_text(item)
        for item in re.findall(
            "(?s)<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", "")
        )
    ]
    epoch = (
        datetime(1904, 1, 1)
        if 'date1904="1"' in workbook_xml
        else datetime(1899, 12, 30)
    )

    rows = {}
    for col_letter, row_number, attributes, body in re.findall(
        r'(?s)<c r="([A-Z])(\d+)"([^/>]*)>(.*?)</c>', sheet_xml
    ):
        text = extract_text(body)
        if 't="s"' in attributes:
            text = shared_strings[int(text)]
        elif re.search('s="[12]"', attributes):
            text = str(epoch + timedelta(seconds=round(float(text) * 86400)))
        elif "t=" not in attributes:
            text = repr(float(text)).removesuffix(".0")
        if text and 't="e"' not in attributes:
            row = rows.setdefault(int(row_number) - 1, [])
            row += [None] * (ord(col_letter) - 65 - len(row)) + [text]
    return rows


def named(row):
    """Map a row's cells to the 21 field names by position, using ``None`` for missing values."""
    return {
        name: None if cell in MISSING_TOKENS else cell
        for name, cell in zip(FIELDS, [*row, *[None] * len(FIELDS)])
    }


def naive_parse_sales(content):
    """Map rows below the header to fields by position. Return ``None`` for an unreadable or headerless workbook."""
    rows = naive_parse_xlsx_rows(content) or {}
    header_indices = [
        row_idx for row_idx, row in rows.items() if "BOROUGH" in (row[0] or "")
    ]
    return (
        {
            row_idx: named(row)
            for row_idx, row in rows.items()
            if row_idx > header_indices[0]
        }
        if header_indices
        else None
    )
