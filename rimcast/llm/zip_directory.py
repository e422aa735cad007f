"""Locate the members of a ZIP file from its central directory, using a few small reads."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa


class _RecordLayout(NamedTuple):
    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def unpack(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if (
            not data.startswith(self.signature, offset)
            or len(data) < offset + self.size
        ):
            raise CorruptArchiveError(
                f"expected a ZIP record with the signature {self.signature.hex()}"
            )
        return struct.unpack_from(self.layout, data, offset)


# Signatures and layouts of the ZIP records. Unused fields are skipped as padding.
_EOCD = _RecordLayout(b"PK\x05\x06", "<12xIIH")
_ZIP64_LOCATOR = _RecordLayout(b"PK\x06\x07", "<8xQ4x")
_ZIP64_EOCD = _RecordLayout(b"PK\x06\x06", "<40xQQ")
_CENTRAL_HEADER = _RecordLayout(b"PK\x01\x02", "<8xHH4xIIIHHH8xI")
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<26xHH")

STORED, DEFLATED = 0, 8
_ENCRYPTED, _UTF8_NAME = 0x1, 0x800
_ZIP64_FIELD, _SEE_ZIP64 = 0x1, 0xFFFFFFFF
_MAX_COMMENT_BYTES = 0xFFFF
_READ_CHUNK_BYTES = 1 << 20


class CorruptArchiveError(ValueError):
    """Raised when an archive or record does not conform to the expected format."""


class ZipMember(NamedTuple):
    name: str
    method: int
    checksum: int
    stored_size: int
    header_offset: int


def read_directory(file: pa.NativeFile) -> list[ZipMember]:
    size, offset = _locate_directory(file)
    directory = _read_at(file, offset, size)
    pos = 0
    members = []
    while pos < size:
        (
            flags,
            method,
            checksum,
            stored_size,
            uncompressed_size,
            *lengths,
            header_offset,
        ) = _CENTRAL_HEADER.unpack(directory, pos)
        name_offset = pos + _CENTRAL_HEADER.size
        extra_offset = name_offset + lengths[0]
        name = directory[name_offset:extra_offset].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise CorruptArchiveError(f"{name} is encrypted")
        extra = directory[extra_offset : extra_offset + lengths[1]]
        _, stored_size, header_offset = _apply_zip64_extra(
            (uncompressed_size, stored_size, header_offset), extra
        )
        members.append(ZipMember(name, method, checksum, stored_size, header_offset))
        pos = name_offset + sum(lengths)
    return members


def data_offset(file: pa.NativeFile, member: ZipMember) -> int:
    """Return the offset of a member's data. This requires reading the local header, which has its own extra fields."""
    header = _read_at(file, member.header_offset, _LOCAL_HEADER.size)
    start = member.header_offset + len(header) + sum(_LOCAL_HEADER.unpack(header))
    if start + member.stored_size > file.size():
        raise CorruptArchiveError(
            f"{member.name} reaches beyond the end of the package"
        )
    return start


def stream_member(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Yield a member's content in chunks, verifying its CRC-32 checksum after the last chunk."""
    if member.method not in (STORED, DEFLATED):
        raise CorruptArchiveError(
            f"{member.name} uses the unsupported compression method {member.method}"
        )
    start = data_offset(file, member)
    end = start + member.stored_size
    chunks = (
        file.read_at(min(_READ_CHUNK_BYTES, end - pos), pos)
        for pos in range(start, end, _READ_CHUNK_BYTES)
    )
    checksum = 0
    for chunk in (
        chunks if member.method == STORED else inflate(chunks, -zlib.MAX_WBITS)
    ):
        checksum = zlib.crc32(chunk, checksum)
        yield chunk
    if checksum != member.checksum:
        raise CorruptArchiveError(f"{member.name} does not match its checksum")


def inflate(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams."""
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk, _READ_CHUNK_BYTES)
            chunk = decompressor.unconsumed_tail
            if decompressor.eof:
                chunk = decompressor.unused_data
                decompressor = zlib.decompressobj(window_bits)
    yield decompressor.flush()


def _read_at(file: pa.NativeFile, offset: int, size: int) -> bytes:
    if offset + size > file.size():
        raise CorruptArchiveError("the directory points beyond the end of the package")
    return file.read_at(size, offset)


def _locate_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the size and offset of the central directory, using the ZIP64 EOCD record if present."""
    length = min(file.size(), _ZIP64_LOCATOR.size + _EOCD.size + _MAX_COMMENT_BYTES)
    tail = file.read_at(length, file.size() - length)
    # The archive comment may contain the signature, so find the EOCD record whose comment ends at EOF.
    pos = tail.rfind(
        _EOCD.signature, 0, max(length - _EOCD.size + len(_EOCD.signature), 0)
    )
    while pos >= 0 and pos + _EOCD.size + _EOCD.unpack(tail, pos)[-1] != length:
        pos = tail.rfind(_EOCD.signature, 0, pos)
    if pos < 0:
        raise CorruptArchiveError("no end of central directory record")
    if pos >= _ZIP64_LOCATOR.size and tail.startswith(
        _ZIP64_LOCATOR.signature, pos - _ZIP64_LOCATOR.size
    ):
        (eocd_offset,) = _ZIP64_LOCATOR.unpack(tail, pos - _ZIP64_LOCATOR.size)
        return _ZIP64_EOCD.unpack(_read_at(file, eocd_offset, _ZIP64_EOCD.size))
    return _EOCD.unpack(tail, pos)[:2]


def _apply_zip64_extra(values: tuple[int, ...], extra: bytes) -> tuple[int, ...]:
    """Resolve values that overflowed 32 bits from the ZIP64 extra field, which stores only the overflowed values."""
    pos = 0
    while pos + 4 <= len(extra):
        field_id, length = struct.unpack_from("<HH", extra, pos)
        if (
            field_id == _ZIP64_FIELD
            and 8 * values.count(_SEE_ZIP64) <= len(extra) - pos - 4
        ):
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_SEE_ZIP64)}Q", extra, pos + 4)
            )
            return tuple(
                next(zip64_values) if value == _SEE_ZIP64 else value for value in values
            )
        pos += 4 + length
    return values
