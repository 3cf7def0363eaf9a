"""Random access to stored members of ZIP files by ranges of bytes.

Only the directory at the end of the file and the wanted ranges are read, so
members of any size can be used where they are, without extraction. ZIP64
directories are understood.
"""

from __future__ import annotations

import struct
from collections.abc import Callable
from dataclasses import dataclass

TAIL = 22 + 65_535  # the end record and its longest comment
ALL_ONES_16, ALL_ONES_32 = 0xFFFF, 0xFFFFFFFF


@dataclass
class Member:
    name: str
    size: int
    method: int
    header: int


def _wide(extra: bytes, values: list[int]) -> list[int]:
    """Replace the sizes and offset that overflow 32 bits by those of the ZIP64 extra field."""
    at = 0
    while at + 4 <= len(extra):
        tag, length = struct.unpack_from("<HH", extra, at)
        if tag == 1:
            wide = iter(struct.unpack_from(f"<{length // 8}Q", extra, at + 4))
            return [next(wide) if v == ALL_ONES_32 else v for v in values]
        at += 4 + length
    return values


def members(read: Callable[[int, int], bytes], size: int) -> dict[str, Member]:
    """The central directory of a file; ``read(offset, length)`` returns a range of it."""
    start = max(0, size - TAIL)
    tail = read(start, size - start)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP file: no end record")
    count, length, offset = struct.unpack_from("<HII", tail, end + 10)
    if ALL_ONES_16 == count or ALL_ONES_32 in (length, offset):
        locator = read(start + end - 20, 20)
        if locator[:4] != b"PK\6\7":
            raise ValueError("the ZIP64 locator is missing")
        wide = read(struct.unpack_from("<Q", locator, 8)[0], 56)
        count, length, offset = struct.unpack_from("<QQQ", wide, 32)
    directory, at, found = read(offset, length), 0, {}
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, plain, name_length, extra_length, comment_length = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name_end = at + 46 + name_length
        plain, packed, header = _wide(directory[name_end:name_end + extra_length], [plain, packed, header])
        name = directory[at + 46:name_end].decode()
        found[name] = Member(name, packed, method, header)
        at = name_end + extra_length + comment_length
    return found


def data_start(read: Callable[[int, int], bytes], member: Member) -> int:
    """Where a stored member's bytes begin."""
    if member.method:
        raise ValueError(f"{member.name} is compressed, so ranges of it can't be read")
    name_length, extra_length = struct.unpack("<HH", read(member.header + 26, 4))
    return member.header + 30 + name_length + extra_length
