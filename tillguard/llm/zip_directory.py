"""Locate and stream ZIP archive members using the central directory (PKWARE APPNOTE 6.3)."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple, Protocol

from tillguard.errors import InputError

STORED, DEFLATED = 0, 8

# Record signatures and struct formats; "x" skips the fields that are not needed.
_EOCD = b"PK\x05\x06", "<4s8xIIH"
_ZIP64_LOCATOR = b"PK\x06\x07", "<4s4xQ4x"
_ZIP64_EOCD = b"PK\x06\x06", "<4s36xQQ"
_CENTRAL_DIRECTORY_ENTRY = b"PK\x01\x02", "<4s4xHH4xIIIHHH8xI"
_LOCAL_HEADER = b"PK\x03\x04", "<4s22xHH"
_ZIP64_FIELD, _SEE_ZIP64 = 0x0001, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 0x0001, 0x0800
_MAX_COMMENT_BYTES = 0xFFFF

_READ_BYTES = 1 << 20


class RangeFile(Protocol):
    def size(self) -> int: ...

    def read_at(self, nbytes: int, offset: int) -> bytes: ...


class Member(NamedTuple):
    name: str
    method: int
    crc32: int
    stored_bytes: int
    header_offset: int


def list_members(file: RangeFile) -> list[Member]:
    """Return the central directory entries. Raise ``InputError`` if the file is not a valid ZIP."""
    directory = file.read_at(*_find_directory(file))
    members = []
    pos = 0
    while pos < len(directory):
        flags, method, crc32, compressed_size, raw_size, *lengths, offset = _unpack(
            _CENTRAL_DIRECTORY_ENTRY, directory, pos
        )
        name_start = pos + _record_size(_CENTRAL_DIRECTORY_ENTRY)
        extra_start = name_start + lengths[0]
        encoding = "utf-8" if flags & _UTF8_NAME else "cp437"
        name = directory[name_start:extra_start].decode(encoding, "replace")
        if flags & _ENCRYPTED:
            raise InputError(f"The member {name} is encrypted.")
        extra = directory[extra_start : extra_start + lengths[1]]
        _, compressed_size, offset = _apply_zip64_extra(
            [raw_size, compressed_size, offset], extra
        )
        members.append(Member(name, method, crc32, compressed_size, offset))
        pos = name_start + sum(lengths)
    return members


def data_offset(file: RangeFile, member: Member) -> int:
    """Return a member's data offset. Its local header and directory entry may differ in length."""
    header_size = _record_size(_LOCAL_HEADER)
    lengths = _unpack(_LOCAL_HEADER, file.read_at(header_size, member.header_offset))
    return member.header_offset + header_size + sum(lengths)


def stream_member(file: RangeFile, member: Member) -> Iterator[bytes]:
    """Yield a member's content in bounded-size chunks, verifying its CRC after the last one."""
    if member.method not in (STORED, DEFLATED):
        raise InputError(
            f"The member {member.name} uses the unknown method {member.method}."
        )
    start = data_offset(file, member)
    end = start + member.stored_bytes
    chunks = (
        file.read_at(min(_READ_BYTES, end - pos), pos)
        for pos in range(start, end, _READ_BYTES)
    )
    crc32 = 0
    for chunk in (
        inflate(chunks, -zlib.MAX_WBITS) if member.method == DEFLATED else chunks
    ):
        crc32 = zlib.crc32(chunk, crc32)
        yield chunk
    if crc32 != member.crc32:
        raise InputError(f"The member {member.name} does not match its checksum.")


def inflate(chunks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams, yielding bounded-size chunks."""
    decompressor = zlib.decompressobj(wbits)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk, _READ_BYTES)
            chunk = decompressor.unconsumed_tail
            if decompressor.eof:
                chunk = decompressor.unused_data
                decompressor = zlib.decompressobj(wbits)
    yield decompressor.flush()


def _find_directory(file: RangeFile) -> tuple[int, int]:
    """Return the length and offset of the central directory."""
    eocd_bytes = _record_size(_EOCD)
    locator_bytes = _record_size(_ZIP64_LOCATOR)
    length = min(file.size(), locator_bytes + eocd_bytes + _MAX_COMMENT_BYTES)
    tail = file.read_at(length, file.size() - length)
    pos = max(len(tail) - eocd_bytes + len(_EOCD[0]), 0)
    # The archive comment may also contain the signature; the real EOCD record ends at EOF.
    while (pos := tail.rfind(_EOCD[0], 0, pos)) >= 0:
        length, offset, comment_bytes = _unpack(_EOCD, tail, pos)
        if pos + eocd_bytes + comment_bytes == len(tail):
            break
    else:
        raise InputError("The file has no ZIP directory; it may be cut off.")
    if pos >= locator_bytes and tail.startswith(_ZIP64_LOCATOR[0], pos - locator_bytes):
        (zip64_eocd_offset,) = _unpack(_ZIP64_LOCATOR, tail, pos - locator_bytes)
        length, offset = _unpack(
            _ZIP64_EOCD, file.read_at(_record_size(_ZIP64_EOCD), zip64_eocd_offset)
        )
    if offset + length > file.size():
        raise InputError("The ZIP directory lies outside the file.")
    return length, offset


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace each value that overflowed 32 bits with the next value in the ZIP64 extra field."""
    num_overflows, pos = values.count(_SEE_ZIP64), 0
    while num_overflows and pos + 4 + 8 * num_overflows <= len(extra):
        field_id, length = struct.unpack_from("<HH", extra, pos)
        if field_id == _ZIP64_FIELD:
            zip64_values = iter(
                struct.unpack_from(f"<{num_overflows}Q", extra, pos + 4)
            )
            return [
                next(zip64_values) if value == _SEE_ZIP64 else value for value in values
            ]
        pos += 4 + length
    if num_overflows:
        raise InputError("A ZIP entry lacks its 64-bit sizes.")
    return values


def _record_size(record: tuple[bytes, str]) -> int:
    return struct.calcsize(record[1])


def _unpack(record: tuple[bytes, str], data: bytes, offset: int = 0) -> tuple:
    signature, layout = record
    if not data.startswith(signature, offset) or offset + _record_size(record) > len(
        data
    ):
        raise InputError("A ZIP record is damaged.")
    return struct.unpack_from(layout, data, offset)[1:]
