"""Read the first sheet of an XLS workbook, stored as BIFF8 records ([MS-XLS]) in a compound file ([MS-CFB])."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from io import BytesIO
from struct import iter_unpack, pack, unpack, unpack_from

from lotledger.sources.cells import (
    SheetRow,
    format_serial_date,
    to_dense_row,
    is_date_format,
    format_number,
)

# BIFF8 record types needed to read cell values.
_FORMULA = 0x0006
_EOF = 0x000A
_DATE1904 = 0x0022
_FILEPASS = 0x002F
_CONTINUE = 0x003C
_BOUNDSHEET = 0x0085
_MULRK = 0x00BD
_XF = 0x00E0
_SST = 0x00FC
_LABELSST = 0x00FD
_NUMBER = 0x0203
_LABEL = 0x0204
_BOOLERR = 0x0205
_STRING = 0x0207
_RK = 0x027E
_FORMAT = 0x041E
_BOF = 0x0809

# Sector IDs at or above this value are reserved markers, such as end-of-chain.
_NO_SECTOR = 0xFFFFFFFB


def read_first_sheet(content: bytes) -> list[SheetRow]:
    """Return the index and cells of each non-empty row in the first sheet. Raises if the workbook is corrupt."""
    stream = _read_workbook_stream(content)
    global_records = defaultdict(list)
    for record_type, parts in _iter_records(stream, 0):
        global_records[record_type].append(parts)
    if global_records[_FILEPASS]:
        raise ValueError("the workbook is encrypted")

    from_1904 = any(data[0] for data, *_ in global_records[_DATE1904])
    format_codes = {
        unpack_from("<H", parts[0])[0]: _read_strings(parts, 2)[0]
        for parts in global_records[_FORMAT]
    }
    is_date = [
        is_date_format(unpack_from("<H", data, 2)[0], format_codes)
        for data, *_ in global_records[_XF]
    ]
    shared = [
        text
        for parts in global_records[_SST]
        for text in _read_strings(parts, 8, *unpack_from("<I", parts[0], 4))
    ]
    sheet_start = [
        unpack_from("<I", data)[0]
        for data, *_ in global_records[_BOUNDSHEET]
        if data[5] == 0
    ][0]

    rows = defaultdict(dict)
    for row_idx, column, style, value in _iter_cells(
        _iter_records(stream, sheet_start), shared
    ):
        if isinstance(value, float):
            value = (
                format_serial_date(value, from_1904)
                if is_date[style]
                else format_number(value)
            )
        if value:
            rows[row_idx][column] = value
    return [(row_idx, to_dense_row(rows[row_idx])) for row_idx in sorted(rows)]


def _iter_cells(
    records: Iterator[tuple[int, list[bytes]]], shared: Sequence[str]
) -> Iterator[tuple]:
    """Yield ``(row, column, style, value)`` for each cell, skipping blank and error cells."""
    for record_type, parts in records:
        data = parts[0]
        if record_type in (_LABELSST, _LABEL, _NUMBER, _BOOLERR, _FORMULA):
            cell = unpack_from("<3H", data)
        if record_type == _LABELSST:
            yield *cell, shared[unpack_from("<I", data, 6)[0]]
        elif record_type in (_RK, _MULRK):
            row_idx, first_column = unpack_from("<2H", data)
            for offset, (style, bits) in enumerate(
                iter_unpack("<Hi", data[4:] if record_type == _RK else data[4:-2])
            ):
                yield row_idx, first_column + offset, style, _decode_rk_number(bits)
        elif record_type == _NUMBER or (
            record_type == _FORMULA and data[12:14] != b"\xff\xff"
        ):
            yield *cell, unpack_from("<d", data, 6)[0]
        elif record_type in (_LABEL, _STRING):
            # A STRING record holds the string result of the preceding formula.
            yield *cell, _read_strings(parts, 6 if record_type == _LABEL else 0)[0]
        elif record_type == _BOOLERR and not data[7]:
            yield *cell, str(bool(data[6])).upper()
        elif record_type == _FORMULA and data[6] == 1:
            yield *cell, str(bool(data[8])).upper()


def _decode_rk_number(bits: int) -> float:
    """Decode an RK number: a 30-bit integer or the high 30 bits of a double, optionally divided by 100."""
    number = (
        float(bits >> 2) if bits & 2 else unpack("<d", pack("<Ii", 0, bits & ~3))[0]
    )
    return number / 100 if bits & 1 else number


def _iter_records(stream: bytes, offset: int) -> Iterator[tuple[int, list[bytes]]]:
    """Yield each record of the substream at ``offset`` with its CONTINUE payloads, skipping embedded charts."""
    depth = 0
    while True:
        record_type = unpack_from("<H", stream, offset)[0]
        parts = []
        while not parts or (
            record_type != _EOF and unpack_from("<H", stream, offset)[0] == _CONTINUE
        ):
            end = offset + 4 + unpack_from("<H", stream, offset + 2)[0]
            parts.append(stream[offset + 4 : end])
            offset = end
        if depth == 0 and (record_type != _BOF or parts[0][:2] != b"\x00\x06"):
            raise ValueError("not a BIFF8 workbook")
        depth += (record_type == _BOF) - (record_type == _EOF)
        if depth == 0:
            return
        if depth == 1:
            yield record_type, parts


def _read_strings(parts: Sequence[bytes], start: int, count: int = 1) -> list[str]:
    """Read strings from a record. A string that spans a CONTINUE record has a new character width flag there."""
    continuations = map(BytesIO, parts[1:])
    buffer = BytesIO(parts[0][start:])

    def read_bytes(size: int) -> bytes:
        nonlocal buffer
        data = buffer.read(size)
        while len(data) < size:
            buffer = next(continuations)
            data += buffer.read(size - len(data))
        return data

    strings = []
    for _ in range(count):
        length, flags = unpack("<HB", read_bytes(3))
        trailer_size = 4 * unpack("<H", read_bytes(2))[0] if flags & 8 else 0
        trailer_size += unpack("<I", read_bytes(4))[0] if flags & 4 else 0
        utf16 = b""
        while remaining := 2 * length - len(utf16):
            utf16 += (
                buffer.read(remaining)
                if flags & 1
                else buffer.read(remaining // 2).decode("latin-1").encode("utf-16-le")
            )
            if len(utf16) < 2 * length:
                flags = read_bytes(1)[0]
        read_bytes(trailer_size)
        strings.append(utf16.decode("utf-16-le", "replace"))
    return strings


def _read_workbook_stream(content: bytes) -> bytes:
    """Reassemble the ``Workbook`` stream from the sectors of the compound file."""
    size = 1 << unpack_from("<H", content, 30)[0]
    (
        directory_start,
        _,
        mini_stream_cutoff,
        mini_fat_start,
        _,
        difat_sector,
        difat_count,
    ) = unpack_from("<7I", content, 48)
    sectors = content[size:]

    fat_sectors = _unpack_uint32s(content[76:512])
    for _ in range(min(difat_count, len(sectors) // size)):
        *difat_entries, difat_sector = _unpack_uint32s(
            sectors[difat_sector * size : (difat_sector + 1) * size]
        )
        fat_sectors += difat_entries
    fat = _unpack_uint32s(
        b"".join(
            sectors[idx * size : (idx + 1) * size]
            for idx in fat_sectors
            if idx < _NO_SECTOR
        )
    )

    entries = list(
        iter_unpack(
            "<64sH50xII4x", _read_sector_chain(sectors, size, fat, directory_start)
        )
    )
    locations = {
        name[: name_len - 2].decode("utf-16-le").lower(): location
        for name, name_len, *location in reversed(entries)
        if name_len
    }
    start, length = locations["workbook"]
    if length < mini_stream_cutoff:
        mini_fat = _unpack_uint32s(
            _read_sector_chain(sectors, size, fat, mini_fat_start)
        )
        stream = _read_sector_chain(
            _read_sector_chain(sectors, size, fat, entries[0][2]), 64, mini_fat, start
        )
    else:
        stream = _read_sector_chain(sectors, size, fat, start)
    if len(stream) < length:
        raise ValueError("the workbook is cut off")
    return stream[:length]


def _read_sector_chain(
    sectors: bytes, size: int, fat: Sequence[int], sector_id: int
) -> bytes:
    chunks = []
    while sector_id < _NO_SECTOR:
        if len(chunks) > len(fat):
            raise ValueError("a chain of sectors runs in a circle")
        chunks.append(sectors[sector_id * size : (sector_id + 1) * size])
        sector_id = fat[sector_id]
    return b"".join(chunks)


def _unpack_uint32s(data: bytes) -> list[int]:
    return list(unpack(f"<{len(data) // 4}I", data))
