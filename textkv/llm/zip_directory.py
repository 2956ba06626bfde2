"""The directory of a ZIP archive, read by range requests alone.

Only the end of the archive, its central directory and the local headers are
read.  Stored (uncompressed) members can then be read in place.
"""

from __future__ import annotations

import struct
from collections.abc import Callable
from typing import NamedTuple

# Record layouts of the ZIP format, little-endian, without the four-byte signature.
END, END_SIGNATURE = struct.Struct("<4H2LH"), b"PK\x05\x06"
LOCATOR, LOCATOR_SIGNATURE = struct.Struct("<LQL"), b"PK\x06\x07"
END64, END64_SIGNATURE = struct.Struct("<Q2H2L4Q"), b"PK\x06\x06"
ENTRY, ENTRY_SIGNATURE = struct.Struct("<6H3L5H2L"), b"PK\x01\x02"
LOCAL, LOCAL_SIGNATURE = struct.Struct("<5H3L2H"), b"PK\x03\x04"
ZIP64_EXTRA = 1
MAX_COMMENT = 0xFFFF


class Member(NamedTuple):
    name: str
    stored: bool
    size: int
    header_at: int


def _signed(data: bytes, at: int, layout: struct.Struct, signature: bytes) -> tuple:
    if at < 0 or data[at:at + 4] != signature:
        raise ValueError(f"damaged ZIP archive: no {signature!r} where one belongs")
    return layout.unpack_from(data, at + 4)


def _wide(extra: bytes, *fields: int) -> list[int]:
    """Fields that are full in 32 bits stand in the ZIP64 extra field, in order."""
    wide, at = iter(()), 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<2H", extra, at)
        if kind == ZIP64_EXTRA:
            wide = iter(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
        at += 4 + size
    return [next(wide) if f == 0xFFFFFFFF else f for f in fields]


def read_members(read: Callable[[int, int], bytes], size: int) -> list[Member]:
    """The members of an archive of ``size`` bytes; ``read(offset, length)`` fetches a range."""
    tail_at = max(0, size - MAX_COMMENT - 4 - END.size - 4 - LOCATOR.size)
    tail = read(tail_at, size - tail_at)
    end_at = tail.rfind(END_SIGNATURE)
    *_, length, start, _ = _signed(tail, end_at, END, END_SIGNATURE)
    locator_at = end_at - 4 - LOCATOR.size
    if locator_at >= 0 and tail[locator_at:locator_at + 4] == LOCATOR_SIGNATURE:
        _, end64_at, _ = _signed(tail, locator_at, LOCATOR, LOCATOR_SIGNATURE)
        *_, length, start = _signed(read(end64_at, 4 + END64.size), 0, END64, END64_SIGNATURE)
    directory, at, members = read(start, length), 0, []
    while at < length:
        (_, _, _, method, _, _, _, packed, full, n_name, n_extra, n_comment, _, _, _,
         header_at) = (*_signed(directory, at, ENTRY, ENTRY_SIGNATURE),)
        at += 4 + ENTRY.size
        name = directory[at:at + n_name].decode("utf-8", "replace")
        full, packed, header_at = _wide(directory[at + n_name:at + n_name + n_extra],
                                        full, packed, header_at)
        members.append(Member(name, method == 0, packed, header_at))
        at += n_name + n_extra + n_comment
    return members


def data_offset(read: Callable[[int, int], bytes], member: Member) -> int:
    """Where the data of a member begins: behind its local header."""
    header = read(member.header_at, 4 + LOCAL.size)
    *_, n_name, n_extra = _signed(header, 0, LOCAL, LOCAL_SIGNATURE)
    return member.header_at + len(header) + n_name + n_extra
